-- One JSON object per element and document.
SELECT feed, ts, element
FROM (SELECT feed, ts, unnest(elements) AS element FROM feed_documents)
WHERE json_type(element) = 'OBJECT'
