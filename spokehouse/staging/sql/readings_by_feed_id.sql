-- One readable count per feed id and time.
SELECT station_id, ts, min(num_bikes_available) AS bikes
FROM status_reports
WHERE num_bikes_available IS NOT NULL
GROUP BY ALL
