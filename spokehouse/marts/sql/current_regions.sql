-- The region of each station's latest listing.
SELECT station_code, nullif(upper(trim(first(region_id ORDER BY ts DESC, region_id DESC), ' ')), '') AS region
FROM station_listings
GROUP BY station_code
