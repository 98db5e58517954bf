WITH snapshots AS (
    SELECT ts, row_number() OVER (ORDER BY ts) AS snapshot_no, lead(ts) OVER (ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT ts FROM station_listings)
),
listed AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY station_code ORDER BY ts) AS n_missed
    FROM (SELECT DISTINCT station_code, ts FROM station_listings) JOIN snapshots USING (ts)
)
SELECT
    station_code,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS n_snapshots,
    last(next_ts ORDER BY ts) AS missing_from
FROM listed
GROUP BY station_code, n_missed
