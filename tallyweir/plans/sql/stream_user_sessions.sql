-- uses: windowed_events
WITH marked AS (
    SELECT *, arrived_ts > lag(arrived_ts) OVER w + INTERVAL 5 MINUTE AS opens
    FROM windowed_events
    WINDOW w AS (PARTITION BY user_name ORDER BY arrived_ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY arrived_ts) AS session
    FROM marked
)
SELECT user_name, min(arrived_ts) AS session_start, max(arrived_ts) AS last_event_ts,
    sum(counter)::BIGINT AS total, count(*) AS events
FROM numbered
GROUP BY user_name, session
