SELECT
    md5(upper(trim(region_id, ' '))) AS h_region_hashkey,
    first(region_id ORDER BY ts, region_id) AS bk_region_id,
    min(ts) AS load_dts,
    'stg_system_regions' AS record_source
FROM stg_system_regions
WHERE region_id IS NOT NULL
GROUP BY 1
