-- uses: checked_requests
WITH records AS (
    SELECT request_id, topic, received_ts, generate_subscripts(elements, 1) - 1 AS position,
        unnest(elements) AS element
    FROM checked_requests
    WHERE status = 'ok'
), fields AS (
    SELECT *, list_reverse(json_keys(element)) AS names,
        list_reverse(json_extract(element, '$.*')) AS vals,
        vals[list_position(names, 'key')] AS k,
        coalesce(vals[list_position(names, 'value')], 'null') AS v
    FROM records
)
SELECT request_id, position::INTEGER AS position, topic, received_ts,
    if(json_type(k) = 'VARCHAR', k ->> '$', NULL) AS record_key,
    CASE
        WHEN json_type(v) = 'VARCHAR' THEN 'string'
        WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(v))
    END AS value_type,
    nullif(v::TEXT, 'null') AS message
FROM fields
