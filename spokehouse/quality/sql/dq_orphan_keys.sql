WITH used AS (
    SELECT 'trip_start' AS relation, start_code AS key_value FROM coded_trips
    UNION ALL
    SELECT 'trip_end', end_code FROM coded_trips
    UNION ALL
    SELECT 'station_region', upper(trim(element ->> 'region_id', ' '))
    FROM feed_elements WHERE feed = 'station_information'
    UNION ALL
    SELECT 'status_station', station_id FROM status_reports
),
defined AS (
    SELECT unnest(['trip_start', 'trip_end']) AS relation, upper(trim(element ->> 'short_name', ' ')) AS key_value
    FROM feed_elements WHERE feed = 'station_information'
    UNION
    SELECT 'station_region', upper(trim(region_id, ' ')) FROM stg_system_regions
    UNION
    SELECT 'status_station', element ->> 'station_id' FROM feed_elements WHERE feed = 'station_information'
)
SELECT relation, key_value, count(*) AS n_rows
FROM used ANTI JOIN defined USING (relation, key_value)
WHERE key_value != ''
GROUP BY ALL
