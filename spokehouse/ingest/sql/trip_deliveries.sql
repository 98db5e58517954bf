-- Stored trips and landed lines together; the stored ones have no file path.
SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM csv_trips
