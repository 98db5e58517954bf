SELECT bk_region_id AS region_id, region_name FROM hub_region LEFT JOIN sat_region_information USING (h_region_hashkey)
