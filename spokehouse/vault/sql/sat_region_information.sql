SELECT DISTINCT
    md5(upper(trim(region_id, ' '))) AS h_region_hashkey,
    region_name,
    ts AS load_dts,
    'stg_system_regions' AS record_source,
    md5(coalesce(region_name, '')) AS hash_diff
FROM stg_system_regions
QUALIFY ts = min(ts) OVER (PARTITION BY coalesce(region_name, ''))
