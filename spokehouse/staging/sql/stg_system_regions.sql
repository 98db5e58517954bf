SELECT ts, element ->> 'region_id' AS region_id, element ->> 'name' AS region_name
FROM feed_elements
WHERE feed = 'system_regions'
