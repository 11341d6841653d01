SELECT object_key, modified_ts, object_text, segments[1] AS route, segments[2] AS bucket,
    if(pieces[-1] = '', pieces[:-2], pieces) AS lines
FROM (
    SELECT *, string_split(object_key, '/') AS segments, string_split(object_text, chr(10)) AS pieces
    FROM sink_objects
)
WHERE len(segments) = 3 AND segments[1] IN ('data', 'errors') AND starts_with(segments[3], 'part-')
