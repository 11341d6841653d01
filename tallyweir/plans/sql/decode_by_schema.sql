-- uses: decoded_messages
WITH objects AS (
    SELECT partition_no, offset_no, reason = 'malformed' AS is_malformed,
        list_reverse(names) AS names, list_reverse(vals) AS vals
    FROM decoded_messages
), fields AS (
    SELECT *,
        coalesce(vals[list_position(names, 'user')], 'null') AS u,
        coalesce(vals[list_position(names, 'counter')], 'null') AS c,
        coalesce(vals[list_position(names, 'unit')], 'null') AS n,
        coalesce(vals[list_position(names, 'source')], 'null') AS s,
        coalesce(vals[list_position(names, 'meta')], 'null') AS m,
        list_reverse(json_keys(m)) AS meta_names,
        list_reverse(json_extract(m, '$.*')) AS meta_vals,
        coalesce(meta_vals[list_position(meta_names, 'retry')], 'null') AS r,
        coalesce(meta_vals[list_position(meta_names, 'tags')], 'null') AS t
    FROM objects
), numbers AS (
    SELECT *, try_cast(CASE
        WHEN json_type(c) = 'NULL' THEN '0'
        WHEN json_type(c) IN ('BIGINT', 'UBIGINT') THEN c::TEXT
        WHEN json_type(c) = 'DOUBLE' THEN trunc(try_cast(c::TEXT AS DECIMAL(38, 18)))::TEXT
        WHEN json_type(c) <> 'VARCHAR' THEN NULL
        WHEN regexp_full_match(c ->> '$', '[[:space:]]*') THEN '0'
        WHEN regexp_full_match(c ->> '$', '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN regexp_extract(c ->> '$', '[+-]?[0-9]+')
    END AS BIGINT) AS number
    FROM fields
), judged AS (
    SELECT *, CASE
        WHEN is_malformed THEN 'malformed'
        WHEN NOT list_has_all(['user', 'counter', 'unit', 'source', 'meta'], names)
            OR NOT list_has_all(['retry', 'tags'], meta_names) THEN 'unknown_field'
        WHEN number IS NULL
            OR json_type(m) NOT IN ('OBJECT', 'NULL')
            OR json_type(r) NOT IN ('BOOLEAN', 'NULL')
            OR json_type(t) NOT IN ('ARRAY', 'NULL')
            OR list_has_any(
                [json_type(u), json_type(n), json_type(s)] || json_type(t, '$[*]'),
                ['OBJECT', 'ARRAY']
            ) THEN 'bad_type'
        WHEN json_type(u) = 'NULL' THEN 'null_key'
        ELSE 'ok'
    END AS reason
    FROM numbers
), accepted AS (
    SELECT partition_no, offset_no, u ->> '$' AS user_name, number AS counter, n ->> '$' AS unit,
        s ->> '$' AS source, try_cast(r ->> '$' AS BOOLEAN) AS retry,
        if(json_type(t) = 'ARRAY', json_array_length(t)::INT, NULL) AS tag_count,
        if(tag_count IS NULL, NULL, coalesce(array_to_string(t ->> '$[*]', ','), '')) AS tags
    FROM judged
    WHERE reason = 'ok'
)
SELECT partition_no, offset_no, reason, accepted.* EXCLUDE (partition_no, offset_no)
FROM judged
LEFT JOIN accepted USING (partition_no, offset_no)
