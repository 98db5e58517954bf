SELECT
    md5(upper(trip_id)) AS h_trip_hashkey,
    started_utc::DATE AS start_date,
    ride_seconds / 60 AS duration_minutes,
    rideable_type,
    member_casual,
    start_code AS start_station_code,
    origin.station_name AS start_station_name,
    origin.region_name AS start_region_name,
    end_code AS end_station_code,
    destination.station_name AS end_station_name,
    destination.region_name AS end_region_name
FROM coded_trips
LEFT JOIN dim_station_current AS origin ON origin.station_code = start_code
LEFT JOIN dim_station_current AS destination ON destination.station_code = end_code
WHERE started_utc < DATE '2024-01-03'
