-- uses: route_records
SELECT * FROM route_records
