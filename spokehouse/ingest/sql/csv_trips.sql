-- The typed trip of each well-formed line, with its id.
WITH typed AS (
    SELECT
        file_path, line_no, has_both_times,
        start_station_id, start_station_name, end_station_id, end_station_name, rideable_type,
        [
            CASE
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                    THEN TRY_CAST(text AS TIMESTAMP)
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?')
                    THEN try(strptime(text, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']))
            END
            FOR text IN [started_at, ended_at]
        ] AS times,
        TRY_CAST(regexp_extract(COLUMNS('.*_(lat|lng)'), '^[-+. 0-9eE]+$') AS DOUBLE) AS "\0",
        CASE lower(member_casual)
            WHEN 'subscriber' THEN 'member' WHEN 'customer' THEN 'casual' ELSE lower(member_casual)
        END AS member_casual
    FROM csv_texts
    WHERE NOT is_malformed
),
spelled AS (
    SELECT
        *,
        [replace(strftime(at_time, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') FOR at_time IN times]
            || [start_station_id, end_station_id, member_casual, rideable_type] AS id_parts
    FROM typed
)
SELECT
    md5(array_to_string([coalesce(part, '') FOR part IN id_parts], '|')) AS trip_id,
    timezone('UTC', times[1]) AS started_at,
    timezone('UTC', times[2]) AS ended_at,
    start_station_id, start_station_name, end_station_id, end_station_name,
    start_lat, start_lng, end_lat, end_lng,
    member_casual,
    rideable_type,
    CASE WHEN has_both_times
        THEN TRY_CAST(coalesce(trunc((epoch_us(times[2]) - epoch_us(times[1])) / 1e6), 0) AS INTEGER)
    END AS duration_seconds,
    split_part(file_path, '/', -1) AS source_file,
    file_path,
    line_no
FROM spelled
