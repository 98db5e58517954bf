WITH months AS (
    SELECT
        coalesce(strftime(timezone('UTC', started_at), '%Y-%m'), 'none') AS start_month,
        count(*) AS n_rows,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM raw_trips
    GROUP BY 1
)
SELECT start_month, column_name, n_rows, n_rows - counts[1] AS n_null, counts[2] AS n_distinct
FROM (UNPIVOT months ON COLUMNS(* EXCLUDE (start_month, n_rows)) INTO NAME column_name VALUE counts)
