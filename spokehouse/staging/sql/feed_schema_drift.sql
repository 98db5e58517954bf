SELECT
    feed,
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n_elements,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (
    SELECT feed, ts, unnest(json_keys(element)) AS field, unnest(json_type(element, '$.*')) AS kind FROM feed_elements
)
GROUP BY ALL
