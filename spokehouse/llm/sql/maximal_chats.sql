WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
), placed AS (
    SELECT *, md5(length(role) || ':' || role || ':' || text) AS digest,
        row_number() OVER (
            PARTITION BY conv_id
            ORDER BY turn NULLS LAST, list_position(['system', 'user', 'assistant'], role) NULLS LAST,
                md5(length(role) || ':' || role || ':' || text)
        ) AS position
    FROM turns
), prefixes AS (
    SELECT conv_id, position, count(*) OVER (PARTITION BY conv_id) AS n_turns,
        string_agg(digest) OVER (PARTITION BY conv_id ORDER BY position) AS prefix
    FROM placed
), maximal AS (
    SELECT min(conv_id) AS conv_id, max(n_turns) AS n_turns, count(*) AS n_copies
    FROM prefixes GROUP BY prefix HAVING bool_and(position = n_turns)
)
SELECT m.conv_id, (position - 1) // 1024 AS part, n_turns, n_copies,
    string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY position) AS text,
    sum(CASE WHEN role = 'assistant' THEN length(text || '<|im_end|>') + 1 ELSE 0 END)::BIGINT AS n_trained_chars
FROM placed p JOIN maximal m ON p.conv_id IS NOT DISTINCT FROM m.conv_id
GROUP BY ALL
