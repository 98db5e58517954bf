WITH cells AS (
    SELECT
        'stg_station_information' AS model,
        unnest(['station_id', 'short_name', 'lat', 'lon']) AS column_name,
        unnest([station_id, short_name, lat::VARCHAR, lon::VARCHAR]) AS value
    FROM stg_station_information
    UNION ALL
    SELECT 'stg_station_status', unnest(['station_id', 'short_name']), unnest([station_id, short_name])
    FROM stg_station_status
    UNION ALL
    SELECT 'stg_system_regions', 'region_id', region_id FROM stg_system_regions
    UNION ALL
    SELECT 'stg_trips', 'trip_id', trip_id FROM stg_trips
),
counts AS (SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL)
SELECT model, column_name, 'not_null' AS test, value, n_rows FROM counts WHERE value IS NULL
UNION ALL
SELECT model, column_name, 'unique', value, n_rows
FROM counts
WHERE value IS NOT NULL AND n_rows > 1 AND model != 'stg_station_status' AND column_name NOT IN ('lat', 'lon')
UNION ALL
SELECT model, column_name, 'relationships', value, n_rows
FROM counts ANTI JOIN (SELECT * FROM counts WHERE model = 'stg_station_information') USING (column_name, value)
WHERE value IS NOT NULL AND model = 'stg_station_status'
