WITH per_key AS (
    SELECT partition_no, msg_key, count(*) AS n, sum(octet_length(payload)) AS size
    FROM topic_messages
    GROUP BY ALL
)
SELECT partition_no, sum(n)::BIGINT AS messages, coalesce(sum(size), 0)::BIGINT AS payload_bytes,
    sum(n) / avg(sum(n)) OVER () AS load_ratio,
    coalesce(sum(n) FILTER (msg_key IS NULL), 0)::BIGINT AS keyless,
    first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
    coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages
FROM per_key
GROUP BY partition_no
