SELECT
    ts,
    element ->> 'station_id' AS station_id,
    element ->> 'name' AS name,
    nullif(element ->> 'short_name', '') AS short_name,
    TRY_CAST(regexp_extract(element ->> 'lat', '^[-+. 0-9eE]+$') AS DOUBLE) AS lat,
    TRY_CAST(regexp_extract(element ->> 'lon', '^[-+. 0-9eE]+$') AS DOUBLE) AS lon,
    nullif(element ->> 'region_id', '') AS region_id,
    TRY_CAST(element ->> 'capacity' AS INTEGER) AS capacity,
    nullif(element ->> 'station_type', '') AS station_type,
    TRY_CAST(element ->> 'has_kiosk' AS BOOLEAN) AS has_kiosk,
    TRY_CAST(element ->> 'eightd_has_key_dispenser' AS BOOLEAN) AS eightd_has_key_dispenser,
    TRY_CAST(element ->> 'electric_bike_surcharge_waiver' AS BOOLEAN) AS electric_bike_surcharge_waiver,
    json_extract_string(element, '$.rental_methods[*]') AS rental_methods,
    element ->> '$.rental_uris.android' AS rental_uri_android,
    element ->> '$.rental_uris.ios' AS rental_uri_ios
FROM feed_elements
WHERE feed = 'station_information' AND (element ->> 'short_name') IS NOT NULL
