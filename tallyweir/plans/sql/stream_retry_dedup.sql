-- uses: windowed_events
WITH marked AS (
    SELECT *, coalesce(
        sent_ts IS NOT NULL AND arrived_ts <= lag(arrived_ts) OVER twins + INTERVAL 10 MINUTE, false
    ) AS is_retry
    FROM windowed_events
    WINDOW twins AS (PARTITION BY payload, sent_ts, msg_key ORDER BY arrived_ts, partition_no, offset_no)
)
SELECT window_start, user_name, sum(if(is_retry, 0, counter))::BIGINT AS total,
    count(*) FILTER (NOT is_retry) AS events, count(*) FILTER (is_retry) AS retries
FROM marked
GROUP BY window_start, user_name
