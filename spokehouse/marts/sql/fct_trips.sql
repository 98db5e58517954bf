SELECT
    md5(upper(trim(trip_id, ' '))) AS h_trip_hashkey,
    rideable_type,
    started_utc AS started_at,
    ended_utc AS ended_at,
    ride_seconds / 60 AS duration_minutes,
    md5(start_code) AS h_start_station_hashkey,
    origin.station_id AS start_station_id,
    origin.station_name AS start_station_name_clean,
    origin.lat AS start_station_lat,
    origin.lon AS start_station_lng,
    md5(end_code) AS h_end_station_hashkey,
    destination.station_id AS end_station_id,
    destination.station_name AS end_station_name_clean,
    destination.lat AS end_station_lat,
    destination.lon AS end_station_lng,
    member_casual
FROM coded_trips
LEFT JOIN dim_station AS origin ON origin.h_station_hashkey = md5(start_code)
LEFT JOIN dim_station AS destination ON destination.h_station_hashkey = md5(end_code)
WHERE started_utc < DATE '2024-01-03'
