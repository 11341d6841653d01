-- uses: windowed_events
SELECT window_start, user_name, sum(counter)::BIGINT AS total, count(*) AS events,
    '{"user":' || to_json(user_name) || ',"total":' || sum(counter) || '}' AS json_line
FROM windowed_events
GROUP BY window_start, user_name
