WITH rides AS (
    SELECT
        strftime(started_utc, '%Y-%m') AS by_month,
        coalesce(region, 'unknown') AS by_region,
        coalesce(member_casual, 'unknown') AS by_rider,
        if(regexp_full_match(rideable_type, '[0-9]+'), 'numbered', coalesce(rideable_type, 'unknown')) AS by_bike,
        ride_seconds
    FROM coded_trips LEFT JOIN current_regions ON station_code = start_code
    WHERE started_at IS NOT NULL
)
SELECT
    grouping(by_month, by_region, by_rider, by_bike)::INTEGER AS rolled_up,
    coalesce(by_month, 'all') AS start_month,
    coalesce(by_region, 'all') AS region,
    coalesce(by_rider, 'all') AS rider,
    coalesce(by_bike, 'all') AS bike,
    count(*) AS n_trips,
    avg(ride_seconds / 60) FILTER (WHERE ride_seconds > 0) AS avg_minutes
FROM rides
GROUP BY CUBE (by_month, by_region, by_rider, by_bike)
HAVING count(*) > 0
