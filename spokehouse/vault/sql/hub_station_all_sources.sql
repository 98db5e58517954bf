WITH mentions AS (
    SELECT station_code, ts, 1 AS source_no FROM station_listings
    UNION ALL
    SELECT start_code, started_at, 2 FROM coded_trips
    UNION ALL
    SELECT end_code, ended_at, 3 FROM coded_trips
)
SELECT
    md5(station_code) AS h_station_hashkey,
    station_code,
    ['feed', 'trip_start', 'trip_end'][min(source_no)] AS record_source,
    min(source_no) > 1 AS is_inferred,
    min(ts) AS first_seen
FROM mentions
WHERE station_code IS NOT NULL
GROUP BY station_code
