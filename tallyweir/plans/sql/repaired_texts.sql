-- uses: decoded_messages
SELECT partition_no, offset_no, arrived_ts,
    '{"user":' || coalesce(last_first[list_position(lowered, 'user')], 'null')
    || ',"counter":' || coalesce(last_first[list_position(lowered, 'counter')], 'null') || '}' AS text
FROM (
    SELECT partition_no, offset_no, arrived_ts, list_reverse(vals)::TEXT[] AS last_first,
        list_transform(list_reverse(names), lambda name: translate(name, 'USERCONT', 'usercont'))
            AS lowered
    FROM decoded_messages
    WHERE reason = 'unknown_field'
)
