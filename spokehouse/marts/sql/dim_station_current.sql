WITH stations AS (
    SELECT station_code, name, lat, lon, capacity, upper(trim(region_id, ' ')) AS region_code, ts
    FROM station_listings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_code ORDER BY ts DESC, name DESC, lat DESC, lon DESC, capacity DESC, region_code DESC
    )
),
regions AS (
    SELECT upper(trim(region_id, ' ')) AS region_code, first(region_name ORDER BY ts DESC, region_name DESC) AS newest
    FROM stg_system_regions
    GROUP BY 1
)
SELECT
    md5(station_code) AS h_station_hashkey, station_code, name AS station_name, lat, lon, capacity,
    region_code AS region_id, newest AS region_name, ts AS last_listed
FROM stations LEFT JOIN regions USING (region_code)
