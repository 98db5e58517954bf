WITH readers (names, upstream) AS (
    VALUES
        (['stg_trips', 'stg_station_information', 'stg_system_regions'], []),
        (['hub_trip', 'link_trip_start_station', 'link_trip_end_station', 'sat_trip_details'], ['stg_trips']),
        (
            ['stg_station_status', 'hub_station', 'link_station_region', 'sat_station_information'],
            ['stg_station_information']
        ),
        (['hub_region', 'sat_region_information', 'dim_region'], ['stg_system_regions']),
        (['dim_station'], ['stg_station_information', 'stg_system_regions']),
        (['fct_trips'], ['stg_station_information', 'stg_system_regions', 'stg_trips'])
),
judged AS (
    SELECT
        unnest(names) AS model,
        upstream,
        (SELECT coalesce(list(model), []) FROM dq_staging_tests WHERE NOT passed) AS failed
    FROM readers
)
SELECT
    model,
    CASE
        WHEN list_has_any(upstream, failed) THEN 'skipped'
        WHEN model IN failed THEN 'failed'
        ELSE 'built'
    END AS status,
    list_sort(list_intersect(upstream, failed)) AS blocked_by
FROM judged
