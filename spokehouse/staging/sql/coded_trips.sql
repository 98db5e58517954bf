-- All trips with their station codes, UTC wall-clock times and unrounded seconds.
SELECT
    *,
    upper(trim(start_station_id, ' ')) AS start_code,
    upper(trim(end_station_id, ' ')) AS end_code,
    timezone('UTC', started_at) AS started_utc,
    timezone('UTC', ended_at) AS ended_utc,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS ride_seconds
FROM raw_trips
