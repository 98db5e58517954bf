WITH first_load AS (
    SELECT DISTINCT md5(station_code) AS h_station_hashkey, name, station_type, NULL::INTEGER AS capacity
    FROM station_listings
    WHERE ts < TIMESTAMPTZ '2023-12-01 00:00:00+00'
),
second_load AS (
    SELECT md5(station_code), name, capacity FROM station_listings WHERE ts >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
    EXCEPT
    SELECT h_station_hashkey, name, capacity FROM first_load
)
SELECT h_station_hashkey, name, capacity, 1 AS load_no FROM first_load
UNION ALL
SELECT *, 2 FROM second_load
