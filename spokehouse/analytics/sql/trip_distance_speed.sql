SELECT
    trip_id,
    CASE WHEN abs(start_lat) <= 90 AND abs(end_lat) <= 90 AND abs(start_lng) <= 180 AND abs(end_lng) <= 180 THEN
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(end_lat - start_lat) / 2) ^ 2
            + cos(radians(start_lat)) * cos(radians(end_lat)) * sin(radians(end_lng - start_lng) / 2) ^ 2
        )))
    END AS distance_km,
    CASE WHEN ride_seconds > 0 THEN distance_km / (ride_seconds / 3600) END AS speed_kmh,
    (speed_kmh > 45) IS TRUE AS too_fast
FROM coded_trips
