-- Each non-empty line with its unquoted fields, which are null if its quoting is broken.
SELECT
    *,
    regexp_full_match(file_path, '(trips/)?[^/]+\.csv') AS accepted,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM trip_csv_lines
WHERE line_text != ''
