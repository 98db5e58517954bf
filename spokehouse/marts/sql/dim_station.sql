SELECT
    h_station_hashkey, bk_station_id AS station_id, name AS station_name, lat, lon, station_type, has_kiosk,
    (SELECT bk_region_id FROM hub_region WHERE h_region_hashkey = membership.h_region_hashkey) AS region_id
FROM hub_station
LEFT JOIN link_station_region AS membership USING (h_station_hashkey)
LEFT JOIN sat_station_information USING (h_station_hashkey)
