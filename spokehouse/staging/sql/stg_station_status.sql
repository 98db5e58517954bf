WITH names AS (
    SELECT station_id, short_name
    FROM station_listings
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, short_name DESC) = 1
)
SELECT ts, short_name, reports.* EXCLUDE (ts)
FROM status_reports AS reports JOIN names USING (station_id)
