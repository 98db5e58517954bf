SELECT
    start_code,
    row_number() OVER (PARTITION BY start_code ORDER BY count(*) DESC, end_code)::INTEGER AS position,
    end_code,
    count(*) AS n_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY start_code) AS share
FROM coded_trips
WHERE start_code IS NOT NULL AND end_code IS NOT NULL
GROUP BY start_code, end_code
QUALIFY position <= 5
