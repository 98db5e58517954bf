SELECT
    md5(station_code) AS h_station_hashkey,
    first(short_name ORDER BY ts, short_name) AS bk_station_id,
    min(ts) AS load_dts,
    'stg_station_information' AS record_source
FROM station_listings
GROUP BY 1
