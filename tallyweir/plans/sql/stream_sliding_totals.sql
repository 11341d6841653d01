-- uses: windowed_events
SELECT time_bucket(INTERVAL 15 SECOND, arrived_ts) - to_seconds(back) AS window_start, user_name,
    sum(counter)::BIGINT AS total, count(*) AS events
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM windowed_events)
GROUP BY 1, 2
