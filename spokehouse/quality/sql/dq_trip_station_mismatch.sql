WITH stations AS (
    SELECT
        station_code,
        list(DISTINCT upper(trim(name, ' '))) AS known_names,
        list(DISTINCT struct_pack(lat, lon)) FILTER (WHERE abs(lat) <= 90 AND abs(lon) <= 180) AS places
    FROM station_listings
    GROUP BY station_code
),
compared AS (
    SELECT
        station_code,
        NOT list_contains(known_names, upper(trim(start_station_name, ' '))) AS is_misnamed,
        CASE WHEN abs(start_lat) <= 90 AND abs(start_lng) <= 180 THEN list_min([
            2 * 6371000 * asin(least(1, sqrt(
                sin(radians(place.lat - start_lat) / 2) ^ 2
                + cos(radians(place.lat)) * cos(radians(start_lat)) * sin(radians(place.lon - start_lng) / 2) ^ 2
            )))
            FOR place IN places
        ]) END AS metres_off
    FROM coded_trips JOIN stations ON station_code = start_code
)
SELECT
    station_code,
    count(*) AS n_trips,
    count(*) FILTER (WHERE is_misnamed) AS n_name_mismatch,
    count(*) FILTER (WHERE metres_off > 500) AS n_place_mismatch
FROM compared
GROUP BY station_code
