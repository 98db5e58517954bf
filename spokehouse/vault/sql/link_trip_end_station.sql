SELECT
    h_trip_hashkey,
    md5(upper(trim(end_station_id, ' '))) AS h_end_station_hashkey,
    md5(upper(h_trip_hashkey || '-' || h_end_station_hashkey)) AS l_trip_end_station_hashkey,
    load_dts,
    record_source
FROM trip_loads
WHERE end_station_id IS NOT NULL
