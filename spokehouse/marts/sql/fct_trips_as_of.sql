WITH sightings AS (
    SELECT station_code, ts, name, capacity
    FROM station_listings
    QUALIFY row_number() OVER (PARTITION BY station_code, ts ORDER BY name DESC, capacity DESC) = 1
)
SELECT
    trip_id,
    origin.ts IS NOT NULL AS start_known,
    origin.name AS start_station_name,
    origin.capacity AS start_capacity,
    destination.ts IS NOT NULL AS end_known,
    destination.name AS end_station_name,
    destination.capacity AS end_capacity
FROM coded_trips
ASOF LEFT JOIN sightings AS origin ON origin.station_code = start_code AND origin.ts <= started_at
ASOF LEFT JOIN sightings AS destination ON destination.station_code = end_code AND destination.ts <= ended_at
