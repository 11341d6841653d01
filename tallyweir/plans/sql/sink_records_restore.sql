-- uses: committed_objects
SELECT object_key, line_no::INTEGER AS line_no, route, bucket, starts_with(line, prefix) AS has_prefix,
    if(has_prefix, line[length(prefix) + 1:], line) AS record_text
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
        if(route = 'data', 'Processed: ', 'Invalid Row: ') AS prefix
    FROM committed_objects
)
