-- The listed stations that trips can refer to.
SELECT upper(trim(short_name, ' ')) AS station_code, * FROM stg_station_information WHERE short_name IS NOT NULL
