-- uses: windowed_events
SELECT date_trunc('day', arrived_ts) AS window_start, user_name, sum(counter)::BIGINT AS total,
    count(*) AS events
FROM windowed_events
GROUP BY 1, 2
