WITH times AS (
    SELECT 'raw_trips' AS source, started_at AS ts FROM raw_trips
    UNION SELECT 'raw_station_information', ts FROM raw_station_information
    UNION SELECT 'raw_station_status', ts FROM raw_station_status
    UNION SELECT 'raw_system_regions', ts FROM raw_system_regions
    UNION SELECT unnest(['raw_trips', 'raw_station_information', 'raw_station_status', 'raw_system_regions']), NULL
),
gaps AS (
    SELECT *, (epoch_us(lead(ts) OVER (PARTITION BY source ORDER BY ts)) - epoch_us(ts)) / 1e6 AS gap FROM times
)
SELECT
    source,
    max(ts) AS newest,
    (epoch_us(TIMESTAMP '2024-01-08') - epoch_us(newest)) / 1e6 AS age_seconds,
    (age_seconds <= 36 * 3600) IS TRUE AS is_fresh,
    max(gap) AS longest_gap_seconds,
    first(ts ORDER BY gap DESC, ts) FILTER (WHERE gap IS NOT NULL) AS gap_start
FROM gaps
GROUP BY source
