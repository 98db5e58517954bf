-- One readable count per station code and time.
SELECT upper(trim(short_name, ' ')) AS station_code, ts, min(num_bikes_available) AS bikes
FROM stg_station_status
WHERE num_bikes_available IS NOT NULL
GROUP BY ALL
