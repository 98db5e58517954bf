WITH RECURSIVE
ties AS (SELECT DISTINCT station_code, station_id FROM station_listings WHERE station_id != ''),
reached (station_code, other_code) AS (
    SELECT station_code, station_code FROM ties
    UNION
    SELECT reached.station_code, onward.station_code
    FROM reached
    JOIN ties ON ties.station_code = other_code
    JOIN ties AS onward USING (station_id)
)
SELECT
    reached.station_code,
    min(other_code) AS master_code,
    count(DISTINCT other_code) AS n_codes,
    count(DISTINCT station_id) AS n_feed_ids
FROM reached JOIN ties ON ties.station_code = other_code
GROUP BY 1
