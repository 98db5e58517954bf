WITH suites (model, test, column_names) AS (
    VALUES
        ('stg_station_information', 'not_null', ['station_id', 'short_name', 'lat', 'lon']),
        ('stg_station_information', 'unique', ['station_id', 'short_name']),
        ('stg_station_status', 'not_null', ['station_id', 'short_name']),
        ('stg_station_status', 'relationships', ['station_id', 'short_name']),
        ('stg_system_regions', 'not_null', ['region_id']),
        ('stg_system_regions', 'unique', ['region_id']),
        ('stg_trips', 'not_null', ['trip_id']),
        ('stg_trips', 'unique', ['trip_id'])
)
SELECT
    model,
    column_name,
    test,
    if(test = 'unique', count(n_rows), coalesce(sum(n_rows), 0))::BIGINT AS n_failures,
    n_failures = 0 AS passed
FROM (SELECT model, test, unnest(column_names) AS column_name FROM suites)
LEFT JOIN dq_staging_failures USING (model, column_name, test)
GROUP BY model, column_name, test
