SELECT * EXCLUDE (trip_id, start_station_id, end_station_id) FROM trip_loads
