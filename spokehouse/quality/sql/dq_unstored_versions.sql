WITH versions AS (
    SELECT
        md5(station_code) AS h_station_hashkey,
        station_id, name, lat, lon, station_type, electric_bike_surcharge_waiver, has_kiosk, rental_methods,
        ts
    FROM station_listings
    UNION ALL
    SELECT * EXCLUDE (load_dts, record_source, hash_diff), NULL FROM sat_station_information
)
SELECT * EXCLUDE (ts), min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_listings
FROM versions
GROUP BY ALL
HAVING count(ts) = count(*)
