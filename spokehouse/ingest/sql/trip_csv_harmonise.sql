SELECT * EXCLUDE (trip_id, file_path, line_no) FROM csv_trips
