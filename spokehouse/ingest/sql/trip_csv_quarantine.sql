WITH judged AS (
    SELECT
        file_path,
        line_no,
        unnest(CASE WHEN is_malformed THEN ['malformed'] ELSE [
            if(is_short, 'short', NULL),
            if(list_count([x.started_at, x.ended_at]) > list_count([t.started_at, t.ended_at]), 'bad_time', NULL),
            if(
                list_count([x.start_lat, x.start_lng, x.end_lat, x.end_lng])
                    > list_count([t.start_lat, t.start_lng, t.end_lat, t.end_lng]),
                'bad_coordinate', NULL
            ),
            if(t.ended_at < t.started_at, 'ends_before_start', NULL)
        ] END) AS reason,
        line_text
    FROM csv_texts AS x LEFT JOIN csv_trips AS t USING (file_path, line_no)
)
SELECT * FROM judged WHERE reason IS NOT NULL
