WITH stations AS (
    SELECT station_code, lat, lon
    FROM station_listings
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY ts DESC, lat DESC, lon DESC) = 1
),
dockless AS (SELECT * FROM raw_trips WHERE end_station_id IS NULL AND abs(end_lat) <= 90 AND abs(end_lng) <= 180),
nearest AS (
    SELECT
        trip_id,
        station_code,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(lat - end_lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(end_lat)) * sin(radians(lon - end_lng) / 2) ^ 2
        ))) AS distance_m
    FROM dockless JOIN stations ON lat BETWEEN end_lat - 0.01 AND end_lat + 0.01
    WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance_m, station_code) = 1
)
SELECT trip_id, station_code, distance_m FROM dockless LEFT JOIN nearest USING (trip_id)
