-- uses: route_records
SELECT route, bucket, unnest(string_split(line, chr(10))) AS line FROM route_records
