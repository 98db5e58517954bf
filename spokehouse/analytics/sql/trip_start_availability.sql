SELECT
    trip_id,
    ts AS reading_ts,
    bikes AS num_bikes_available,
    (epoch_us(started_at) - epoch_us(ts)) / 1e6 AS age_seconds
FROM coded_trips ASOF LEFT JOIN readings_by_code ON station_code = start_code AND ts <= started_at
