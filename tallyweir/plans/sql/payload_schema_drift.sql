-- uses: decoded_messages
WITH fields AS (
    SELECT partition_no, offset_no, arrived_ts, reason, unnest(names) AS field_name,
        json_type(unnest(vals)) AS kind, generate_subscripts(names, 1) AS place
    FROM decoded_messages
), last_values AS (
    SELECT * FROM fields
    QUALIFY place = max(place) OVER (PARTITION BY partition_no, offset_no, field_name)
)
SELECT field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(kind, 'null'))
    END AS json_type,
    count(*) AS messages, count(*) FILTER (reason <> 'ok') AS rejected,
    min(arrived_ts) AS first_ts, max(arrived_ts) AS last_ts,
    field_name IN ('user', 'counter') AS is_known
FROM last_values
GROUP BY 1, 2
