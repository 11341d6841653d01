-- uses: windowed_events
SELECT time_bucket(INTERVAL 5 SECOND, coalesce(sent_ts, arrived_ts)) AS window_start, user_name,
    sum(counter)::BIGINT AS total, count(*) AS events
FROM windowed_events
WHERE arrived_ts < time_bucket(INTERVAL 5 SECOND, coalesce(sent_ts, arrived_ts)) + INTERVAL 65 SECOND
    AND coalesce(sent_ts, arrived_ts) <= arrived_ts + INTERVAL 60 SECOND
GROUP BY 1, 2
