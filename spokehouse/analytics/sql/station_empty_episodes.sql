WITH marked AS (
    SELECT
        *,
        min(ts) FILTER (WHERE bikes != 0) OVER (PARTITION BY station_id ORDER BY ts DESC) AS refilled_at
    FROM readings_by_feed_id
)
SELECT
    station_id,
    min(ts) AS empty_from,
    count(*) AS n_readings,
    refilled_at,
    (epoch_us(refilled_at) - epoch_us(empty_from)) / 6e7 AS empty_minutes
FROM marked
WHERE bikes = 0
GROUP BY station_id, refilled_at
