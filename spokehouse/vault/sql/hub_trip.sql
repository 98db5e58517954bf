SELECT h_trip_hashkey, trip_id AS bk_trip_id, load_dts, record_source FROM trip_loads
