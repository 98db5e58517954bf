-- Each staged trip with its hash key and the stamps of the first run that sees it.
SELECT
    md5(upper(trim(trip_id, ' '))) AS h_trip_hashkey,
    staged.*,
    if(source_file < '202312', TIMESTAMPTZ '2023-12-01 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00') AS load_dts,
    'stg_trips' AS record_source
FROM stg_trips AS staged JOIN raw_trips USING (trip_id)
