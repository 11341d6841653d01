-- uses: windowed_events
SELECT coalesce(sent_ts, arrived_ts)::DATE AS event_day, user_name,
    sum(counter)::BIGINT AS total, count(*) AS events,
    count(DISTINCT arrived_ts::DATE) AS loads, max(arrived_ts::DATE) AS last_load_day
FROM windowed_events
GROUP BY ALL
