SELECT
    trip_id,
    bool_or(file_path IS NULL) AS already_stored,
    count(file_path) AS n_lines,
    count(DISTINCT file_path) AS n_files,
    count(DISTINCT [start_station_name, end_station_name]) AS n_name_versions,
    count(DISTINCT [start_lat, start_lng, end_lat, end_lng]) AS n_place_versions,
    n_name_versions > 1 OR n_place_versions > 1 AS has_conflict
FROM trip_deliveries
GROUP BY trip_id
HAVING count(*) > 1
