WITH moves AS (
    SELECT start_code AS station_code, date_trunc('hour', started_utc) AS hour_utc, -1 AS change FROM coded_trips
    UNION ALL
    SELECT end_code, date_trunc('hour', ended_utc), 1 FROM coded_trips
)
SELECT
    station_code,
    timezone('UTC', hour_utc) AS hour_start,
    count(*) FILTER (WHERE change < 0) AS departures,
    count(*) FILTER (WHERE change > 0) AS arrivals,
    arrivals - departures AS net_flow,
    sum(sum(change)) OVER (PARTITION BY station_code, hour_utc::DATE ORDER BY hour_utc)::BIGINT AS day_balance
FROM moves
WHERE station_code IS NOT NULL AND hour_utc IS NOT NULL
GROUP BY station_code, hour_utc
