SELECT
    trip_id,
    rideable_type AS bike_no,
    lag(end_code) OVER rides AS from_code,
    start_code AS to_code,
    (epoch_us(started_at) - epoch_us(lag(ended_at) OVER rides)) / 1e6 AS idle_seconds
FROM coded_trips
WHERE started_at IS NOT NULL AND regexp_full_match(rideable_type, '[0-9]+')
WINDOW rides AS (PARTITION BY rideable_type ORDER BY started_at, trip_id)
QUALIFY from_code != to_code
