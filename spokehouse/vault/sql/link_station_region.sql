SELECT
    md5(station_code) AS h_station_hashkey,
    md5(upper(trim(region_id, ' '))) AS h_region_hashkey,
    md5(upper(h_station_hashkey || '-' || h_region_hashkey)) AS l_station_region_hashkey,
    min(ts) AS load_dts,
    'stg_station_information' AS record_source
FROM station_listings
WHERE region_id IS NOT NULL
GROUP BY 1, 2
