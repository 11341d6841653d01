-- uses: bridge_texts, decoded(bridge_texts)
SELECT time_bucket(INTERVAL 5 SECOND, received_ts) AS window_start, user_name,
    sum(counter)::BIGINT AS total, count(*) AS events, count(DISTINCT request_id) AS requests
FROM decoded_bridge_texts
WHERE topic = 'counters' AND reason = 'ok'
GROUP BY ALL
