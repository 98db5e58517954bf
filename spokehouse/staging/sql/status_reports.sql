-- The status elements that have a station id, known or not.
SELECT
    ts,
    element ->> 'station_id' AS station_id,
    TRY_CAST(element ->> 'num_bikes_available' AS INTEGER) AS num_bikes_available,
    TRY_CAST(element ->> 'num_bikes_disabled' AS INTEGER) AS num_bikes_disabled,
    TRY_CAST(element ->> 'num_docks_available' AS INTEGER) AS num_docks_available,
    TRY_CAST(element ->> 'num_docks_disabled' AS INTEGER) AS num_docks_disabled,
    TRY_CAST(element ->> 'is_installed' AS BOOLEAN) AS is_installed,
    TRY_CAST(element ->> 'is_renting' AS BOOLEAN) AS is_renting,
    TRY_CAST(element ->> 'is_returning' AS BOOLEAN) AS is_returning,
    to_timestamp(TRY_CAST(element ->> 'last_reported' AS BIGINT)) AS last_reported,
    TRY_CAST(element ->> 'eightd_has_available_keys' AS BOOLEAN) AS eightd_has_available_keys
FROM feed_elements
WHERE feed = 'station_status' AND (element ->> 'station_id') IS NOT NULL
