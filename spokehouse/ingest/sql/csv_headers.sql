-- Each file's header names, trimmed and lower-cased.
SELECT file_path, [lower(trim(field)) FOR field IN fields] AS headers FROM csv_fields WHERE line_no = 1
