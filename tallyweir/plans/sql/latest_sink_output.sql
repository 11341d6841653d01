-- uses: committed_objects
SELECT route, object_key, bucket, modified_ts, len(lines) AS line_count, object_text
FROM committed_objects
QUALIFY row_number() OVER (PARTITION BY route ORDER BY modified_ts DESC, object_key DESC) = 1
