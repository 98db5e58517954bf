SELECT
    trip_id,
    rideable_type,
    timezone('UTC', started_at) AS started_at,
    timezone('UTC', ended_at) AS ended_at,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng,
    member_casual
FROM raw_trips
WHERE started_at < TIMESTAMPTZ '2024-01-03 00:00:00+00'
