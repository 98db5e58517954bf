WITH RECURSIVE
timed AS (SELECT * FROM coded_trips WHERE start_code != end_code AND duration_seconds > 0),
legs AS (
    SELECT start_code, end_code, list_sort(list(duration_seconds))[(count(*) + 1) // 2] AS seconds
    FROM timed
    GROUP BY start_code, end_code
    HAVING count(*) >= 3
),
best (station_code, travel_seconds, n_legs) USING KEY (station_code) AS (
    (SELECT start_code, 0::BIGINT, 0 FROM timed GROUP BY start_code ORDER BY count(*) DESC, start_code LIMIT 1)
    UNION ALL
    SELECT end_code, min(best.travel_seconds + seconds), min(best.n_legs + 1)
    FROM best
    JOIN legs ON start_code = best.station_code
    LEFT JOIN recurring.best AS known ON known.station_code = end_code
    WHERE (best.travel_seconds + seconds >= known.travel_seconds) IS NOT TRUE
    GROUP BY end_code
)
SELECT * FROM best
