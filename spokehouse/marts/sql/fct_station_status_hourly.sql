SELECT
    station_id,
    date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS n_readings,
    min(bikes) AS min_bikes,
    max(bikes) AS max_bikes,
    avg(bikes) AS avg_bikes,
    avg((bikes = 0)::INTEGER) AS empty_share,
    arg_max(bikes, ts) AS last_bikes
FROM readings_by_feed_id
GROUP BY ALL
