WITH keys (model, entity, hashkey) AS (
    SELECT 'hub_trip', 'trip', h_trip_hashkey FROM hub_trip
    UNION ALL SELECT 'sat_trip_details', 'trip', h_trip_hashkey FROM sat_trip_details
    UNION ALL SELECT 'link_trip_start_station', 'trip', h_trip_hashkey FROM link_trip_start_station
    UNION ALL SELECT 'link_trip_end_station', 'trip', h_trip_hashkey FROM link_trip_end_station
    UNION ALL SELECT 'hub_station', 'station', h_station_hashkey FROM hub_station
    UNION ALL SELECT 'sat_station_information', 'station', h_station_hashkey FROM sat_station_information
    UNION ALL SELECT 'link_trip_start_station', 'station', h_start_station_hashkey FROM link_trip_start_station
    UNION ALL SELECT 'link_trip_end_station', 'station', h_end_station_hashkey FROM link_trip_end_station
    UNION ALL SELECT 'link_station_region', 'station', h_station_hashkey FROM link_station_region
    UNION ALL SELECT 'hub_region', 'region', h_region_hashkey FROM hub_region
    UNION ALL SELECT 'sat_region_information', 'region', h_region_hashkey FROM sat_region_information
    UNION ALL SELECT 'link_station_region', 'region', h_region_hashkey FROM link_station_region
),
relations (child, parent, entity) AS (
    VALUES
        ('link_trip_start_station', 'hub_trip', 'trip'), ('link_trip_start_station', 'hub_station', 'station'),
        ('link_trip_end_station', 'hub_trip', 'trip'), ('link_trip_end_station', 'hub_station', 'station'),
        ('link_station_region', 'hub_station', 'station'), ('link_station_region', 'hub_region', 'region'),
        ('sat_trip_details', 'hub_trip', 'trip'), ('hub_trip', 'sat_trip_details', 'trip'),
        ('sat_station_information', 'hub_station', 'station'), ('hub_station', 'sat_station_information', 'station'),
        ('sat_region_information', 'hub_region', 'region'), ('hub_region', 'sat_region_information', 'region')
)
SELECT
    child,
    parent,
    count(used.model) AS n_rows,
    count(used.model) - count(used.hashkey) AS n_null_keys,
    count(used.hashkey) - count(known.hashkey) AS n_orphans
FROM relations
LEFT JOIN keys AS used ON used.model = child AND used.entity = relations.entity
LEFT JOIN (SELECT DISTINCT * FROM keys) AS known ON known.model = parent AND known.hashkey = used.hashkey
GROUP BY child, parent
