WITH days AS (
    SELECT timezone('UTC', ts)::DATE AS snapshot_date FROM raw_station_information
    UNION
    SELECT timezone('UTC', ts)::DATE FROM raw_station_status
),
grid AS (
    SELECT h_station_hashkey, snapshot_date, timezone('UTC', snapshot_date + INTERVAL 1 DAY) AS day_end
    FROM hub_station JOIN days ON snapshot_date >= timezone('UTC', load_dts)::DATE
)
SELECT grid.h_station_hashkey, snapshot_date, i.load_dts AS information_load_dts, s.load_dts AS status_load_dts
FROM grid
ASOF LEFT JOIN sat_station_information AS i ON i.h_station_hashkey = grid.h_station_hashkey AND i.load_dts < day_end
ASOF LEFT JOIN distinct_status_reports AS s ON s.h_station_hashkey = grid.h_station_hashkey AND s.load_dts < day_end
