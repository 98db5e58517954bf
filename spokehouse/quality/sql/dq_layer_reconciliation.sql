WITH facts AS (SELECT h_trip_hashkey, count(*) AS n FROM fct_trips GROUP BY h_trip_hashkey)
SELECT
    coalesce(source_file, '') AS source_file,
    count(*) AS n_raw,
    count(*) - count(started_at) AS n_no_start,
    count(*) FILTER (WHERE started_utc >= DATE '2024-01-03') AS n_after_cutoff,
    count(n) AS n_staged,
    count(n) FILTER (WHERE start_station_id IS NOT NULL) AS n_start_links,
    count(n) FILTER (WHERE end_station_id IS NOT NULL) AS n_end_links,
    coalesce(sum(n), 0)::BIGINT AS n_fact_rows,
    count(*) FILTER (WHERE n > 1) AS n_multiplied
FROM coded_trips LEFT JOIN facts ON h_trip_hashkey = md5(upper(trim(trip_id, ' ')))
GROUP BY 1
