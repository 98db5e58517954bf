WITH moves AS (
    SELECT start_code AS code, started_at AS moved_at, -1 AS change FROM coded_trips
    UNION ALL
    SELECT end_code, ended_at, 1 FROM coded_trips
),
traffic AS (
    SELECT
        station_code, ts, count(*) FILTER (WHERE change > 0) AS n_in, count(*) FILTER (WHERE change < 0) AS n_out
    FROM moves ASOF JOIN readings_by_code ON station_code = code AND moved_at <= ts
    GROUP BY ALL
),
intervals AS (
    SELECT
        *, bikes - coalesce(n_in - n_out, 0) - lag(bikes) OVER (PARTITION BY station_code ORDER BY ts) AS unexplained
    FROM readings_by_code LEFT JOIN traffic USING (station_code, ts)
)
SELECT
    station_code,
    timezone('UTC', ts)::DATE AS reading_date,
    count(*) AS n_intervals,
    coalesce(sum(n_in), 0)::BIGINT AS arrivals,
    coalesce(sum(n_out), 0)::BIGINT AS departures,
    sum(greatest(unexplained, 0))::BIGINT AS bikes_added,
    sum(greatest(-unexplained, 0))::BIGINT AS bikes_removed
FROM intervals
WHERE unexplained IS NOT NULL
GROUP BY ALL
