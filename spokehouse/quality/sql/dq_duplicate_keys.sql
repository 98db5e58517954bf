WITH checked (feed, field) AS (
    VALUES
        ('station_information', 'station_id'), ('station_information', 'short_name'),
        ('station_status', 'station_id'), ('system_regions', 'region_id')
),
listed AS (SELECT feed, ts, unnest(elements) AS element FROM (SELECT DISTINCT * FROM feed_documents))
SELECT feed, field, ts, json_extract_string(element, field) AS key_value, count(*) AS n_elements
FROM listed JOIN checked USING (feed)
WHERE key_value != ''
GROUP BY ALL
HAVING count(*) > 1
