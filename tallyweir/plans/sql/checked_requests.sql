WITH parsed AS (
    SELECT *, if(
        json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ),
        body,
        NULL
    ) AS document
    FROM (SELECT *, count(*) AS copies FROM bridge_requests GROUP BY ALL)
), with_records AS (
    SELECT *, list_reverse(json_extract(document, '$.*'))[
        list_position(list_reverse(json_keys(document)), 'records')
    ] AS records
    FROM parsed
)
SELECT request_id, topic, received_ts, copies, json_extract(records, '$[*]') AS elements,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(records) IS DISTINCT FROM 'ARRAY'
            OR NOT list_has_all(['OBJECT'], json_type(records, '$[*]')) THEN 'bad_envelope'
        WHEN json_array_length(records) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status
FROM with_records
