-- The status satellite without its hash_diff, whose text is free.
SELECT
    md5(upper(trim(short_name, ' '))) AS h_station_hashkey,
    * EXCLUDE (ts, short_name),
    min(ts) AS load_dts,
    'stg_station_status' AS record_source
FROM stg_station_status
GROUP BY ALL
