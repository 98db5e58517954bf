WITH derived AS (
    SELECT
        *,
        md5(array_to_string([
            coalesce(part, '')
            FOR part IN [
                replace(strftime(started_utc, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''),
                replace(strftime(ended_utc, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''),
                start_station_id, end_station_id, member_casual, rideable_type
            ]
        ], '|')) AS derived_id
    FROM coded_trips
)
SELECT
    coalesce(source_file, '') AS source_file,
    count(*) AS n_trips,
    count(*) FILTER (WHERE trip_id != derived_id) AS n_foreign_ids,
    count(*) - count(duration_seconds) AS n_missing_durations,
    count(*) FILTER (WHERE duration_seconds != coalesce(trunc(ride_seconds), 0)) AS n_wrong_durations
FROM derived
GROUP BY 1
