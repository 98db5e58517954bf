SELECT
    h_trip_hashkey,
    md5(upper(trim(start_station_id, ' '))) AS h_start_station_hashkey,
    md5(upper(h_trip_hashkey || '-' || h_start_station_hashkey)) AS l_trip_start_station_hashkey,
    load_dts,
    record_source
FROM trip_loads
WHERE start_station_id IS NOT NULL
