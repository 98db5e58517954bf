WITH sightings AS (
    SELECT station_code, ts, max(upper(trim(region_id, ' '))) AS region_code FROM station_listings GROUP BY ALL
),
changes AS (
    SELECT *
    FROM sightings
    QUALIFY region_code IS DISTINCT FROM lag(region_code) OVER (PARTITION BY station_code ORDER BY ts)
)
SELECT
    md5(upper(md5(station_code) || '-' || md5(region_code))) AS l_station_region_hashkey,
    md5(station_code) AS h_station_hashkey,
    md5(region_code) AS h_region_hashkey,
    ts AS valid_from,
    lead(ts) OVER (PARTITION BY station_code ORDER BY ts) AS valid_to
FROM changes
QUALIFY region_code IS NOT NULL
