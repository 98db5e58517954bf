WITH known (name, legacy) AS (
    VALUES
        ('started_at', 'starttime'), ('ended_at', 'stoptime'),
        ('start_station_id', 'start station id'), ('start_station_name', 'start station name'),
        ('end_station_id', 'end station id'), ('end_station_name', 'end station name'),
        ('start_lat', 'start station latitude'), ('start_lng', 'start station longitude'),
        ('end_lat', 'end station latitude'), ('end_lng', 'end station longitude'),
        ('member_casual', 'usertype'), ('rideable_type', 'bikeid')
),
files AS (
    SELECT
        file_path,
        coalesce(headers, []) AS headers,
        (SELECT list(known ORDER BY name) FROM known) AS pairs,
        count(*) FILTER (WHERE line_no > 1 AND line_text != '') AS n_lines
    FROM trip_csv_lines LEFT JOIN csv_headers USING (file_path)
    GROUP BY 1, 2
)
SELECT
    file_path,
    regexp_full_match(file_path, '(trips/)?[^/]+\.csv') AS accepted,
    n_lines,
    [pair.name FOR pair IN pairs IF pair.name NOT IN headers AND pair.legacy NOT IN headers] AS missing_columns,
    [pair.name FOR pair IN pairs IF pair.name NOT IN headers AND pair.legacy IN headers] AS aliased_columns,
    list_sort([
        found FOR found IN list_distinct(headers)
        IF NOT list_contains([if(pair.name IN headers, pair.name, pair.legacy) FOR pair IN pairs], found)
    ]) AS ignored_headers
FROM files
