-- uses: windowed_events
SELECT user_name, sum(counter)::BIGINT AS total, count(*) AS events,
    min(arrived_ts) AS first_ts, max(arrived_ts) AS last_ts,
    'User: ' || user_name || ' / counter: ' || sum(counter) AS display
FROM windowed_events
GROUP BY user_name
