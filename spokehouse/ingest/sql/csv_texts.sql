-- The text of each trip column in each body line of the accepted files.
WITH body AS (
    SELECT *, [nullif(nullif(field, ''), 'NULL') FOR field IN fields] AS texts, headers AS h
    FROM csv_fields JOIN csv_headers USING (file_path)
    WHERE accepted AND line_no > 1
)
SELECT
    file_path,
    line_no,
    line_text,
    fields IS NULL OR len(fields) > len(h) AS is_malformed,
    len(fields) < len(h) AS is_short,
    list_has_any(h, ['started_at', 'starttime']) AND list_has_any(h, ['ended_at', 'stoptime']) AS has_both_times,
    texts[coalesce(list_position(h, 'started_at'), list_position(h, 'starttime'))] AS started_at,
    texts[coalesce(list_position(h, 'ended_at'), list_position(h, 'stoptime'))] AS ended_at,
    texts[coalesce(list_position(h, 'start_station_id'), list_position(h, 'start station id'))] AS start_station_id,
    texts[coalesce(list_position(h, 'start_station_name'), list_position(h, 'start station name'))]
        AS start_station_name,
    texts[coalesce(list_position(h, 'end_station_id'), list_position(h, 'end station id'))] AS end_station_id,
    texts[coalesce(list_position(h, 'end_station_name'), list_position(h, 'end station name'))] AS end_station_name,
    texts[coalesce(list_position(h, 'start_lat'), list_position(h, 'start station latitude'))] AS start_lat,
    texts[coalesce(list_position(h, 'start_lng'), list_position(h, 'start station longitude'))] AS start_lng,
    texts[coalesce(list_position(h, 'end_lat'), list_position(h, 'end station latitude'))] AS end_lat,
    texts[coalesce(list_position(h, 'end_lng'), list_position(h, 'end station longitude'))] AS end_lng,
    texts[coalesce(list_position(h, 'member_casual'), list_position(h, 'usertype'))] AS member_casual,
    texts[coalesce(list_position(h, 'rideable_type'), list_position(h, 'bikeid'))] AS rideable_type
FROM body
