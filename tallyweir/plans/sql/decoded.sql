-- The rules for events, applied to the column "text" of a source.
WITH first_objects AS (
    SELECT *, CASE
        WHEN NOT regexp_matches(text, '^[ \t\r\n]*\{') THEN NULL
        WHEN json_valid(text) THEN text
        ELSE list_filter(
            list_transform(
                list_filter(range(1, length(text) + 1), lambda i: text[i] = '}'),
                lambda i: text[:i]
            ),
            lambda head: json_valid(head)
        )[1]
    END AS lenient
    FROM $source
), strict_objects AS (
    -- DuckDB lets trailing commas, NaN and Infinity pass.
    SELECT * EXCLUDE (lenient), if(
        regexp_matches(regexp_replace(lenient, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
        NULL,
        lenient
    ) AS document
    FROM first_objects
), fields AS (
    SELECT *, json_keys(document) AS names, json_extract(document, '$.*') AS vals
    FROM strict_objects
), known_fields AS (
    SELECT *,
        coalesce(list_reverse(vals)[list_position(list_reverse(names), 'user')], 'null') AS u,
        coalesce(list_reverse(vals)[list_position(list_reverse(names), 'counter')], 'null') AS c
    FROM fields
), numbers AS (
    SELECT *, try_cast(CASE
        WHEN json_type(c) = 'NULL' THEN 0
        WHEN json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN trunc(try_cast(c::TEXT AS DOUBLE))
        WHEN json_type(c) <> 'VARCHAR' THEN NULL
        WHEN regexp_full_match(c ->> '$', '[[:space:]]*') THEN 0
        WHEN regexp_full_match(c ->> '$', '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN regexp_extract(c ->> '$', '[+-]?[0-9]+')::DOUBLE
    END AS INTEGER) AS number
    FROM known_fields
), judged AS (
    SELECT *, CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN NOT list_has_all(['user', 'counter'], names) THEN 'unknown_field'
        WHEN json_type(u) IN ('OBJECT', 'ARRAY') OR number IS NULL THEN 'bad_type'
        WHEN json_type(u) = 'NULL' THEN 'null_key'
        ELSE 'ok'
    END AS reason
    FROM numbers
)
SELECT * EXCLUDE (document, u, c, number),
    if(reason = 'ok', u ->> '$', NULL) AS user_name,
    if(reason = 'ok', number, NULL) AS counter
FROM judged
