WITH changes AS (
    SELECT unnest([started_at, ended_at]) AS ts, unnest([1, -1]) AS change FROM raw_trips WHERE ended_at > started_at
),
levels AS (SELECT *, sum(change) OVER (ORDER BY ts)::BIGINT AS under_way FROM changes)
SELECT
    timezone('UTC', ts)::DATE AS start_date,
    count(*) AS n_started,
    max(under_way) AS peak_trips,
    first(ts ORDER BY under_way DESC, ts) AS peak_at
FROM levels
WHERE change = 1
GROUP BY 1
