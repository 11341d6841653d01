-- uses: decoded_messages
SELECT *, time_bucket(INTERVAL 5 SECOND, arrived_ts) AS window_start
FROM decoded_messages
WHERE reason = 'ok'
