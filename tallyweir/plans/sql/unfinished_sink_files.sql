WITH listed AS (
    SELECT *, string_split(object_key, '/') AS segments,
        string_split(object_text, chr(10)) AS pieces, max(modified_ts) OVER () AS now_ts
    FROM sink_objects
)
SELECT object_key, segments[1] AS route, segments[2] AS bucket, modified_ts,
    len(pieces) - (pieces[-1] = '')::BIGINT AS line_count,
    modified_ts < now_ts - INTERVAL 1 HOUR AS is_abandoned
FROM listed
WHERE len(segments) = 3 AND segments[1] IN ('data', 'errors') AND starts_with(segments[3], '.part-')
