-- uses: checked_requests, bridge_texts, decoded(bridge_texts)
SELECT request_id, r.topic, status, count(position) AS records,
    count(*) FILTER (reason = 'ok') AS accepted, copies
FROM checked_requests r
LEFT JOIN decoded_bridge_texts USING (request_id)
GROUP BY request_id, r.topic, status, copies
