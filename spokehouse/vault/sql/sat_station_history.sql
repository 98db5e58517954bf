WITH sightings AS (
    SELECT station_code, ts, struct_pack(name, lat, lon, capacity, region_id) AS tracked
    FROM station_listings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_code, ts ORDER BY name DESC, lat DESC, lon DESC, capacity DESC, region_id DESC
    )
),
changes AS (
    SELECT * FROM sightings QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY station_code ORDER BY ts)
)
SELECT
    station_code,
    (row_number() OVER in_order)::INTEGER AS version_no,
    ts AS valid_from,
    lead(ts) OVER in_order AS valid_to,
    tracked.*
FROM changes
WINDOW in_order AS (PARTITION BY station_code ORDER BY ts)
