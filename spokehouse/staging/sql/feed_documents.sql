-- The documents of all three feeds, each with its array of elements.
SELECT 'station_information' AS feed, ts, doc, json_extract(doc, '$.data.stations[*]') AS elements
FROM raw_station_information
UNION ALL
SELECT 'station_status', ts, doc, json_extract(doc, '$.data.stations[*]') FROM raw_station_status
UNION ALL
SELECT 'system_regions', ts, doc, json_extract(doc, '$.data.regions[*]') FROM raw_system_regions
