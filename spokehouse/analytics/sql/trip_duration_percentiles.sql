SELECT
    isodow(started_utc)::INTEGER AS weekday,
    hour(started_utc)::INTEGER AS start_hour,
    coalesce(member_casual, 'unknown') AS rider,
    count(*) AS n_trips,
    quantile_cont(ride_seconds / 60, 0.5) AS p50,
    quantile_cont(ride_seconds / 60, 0.9) AS p90,
    quantile_cont(ride_seconds / 60, 0.99) AS p99
FROM coded_trips
WHERE ride_seconds > 0
GROUP BY ALL
