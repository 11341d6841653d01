-- uses: windowed_events
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY total DESC, user_name))::INTEGER AS rank_no,
    user_name, total, events,
    events / sum(events) OVER (PARTITION BY hour_start) AS event_share
FROM (
    SELECT date_trunc('hour', arrived_ts) AS hour_start, user_name,
        sum(counter)::BIGINT AS total, count(*) AS events
    FROM windowed_events
    GROUP BY ALL
)
QUALIFY rank_no <= 10
