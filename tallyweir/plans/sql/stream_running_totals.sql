-- uses: windowed_totals
SELECT window_start, user_name, total, (sum(total) OVER w)::BIGINT AS running_total,
    (sum(events) OVER w)::BIGINT AS running_events
FROM windowed_totals
WINDOW w AS (PARTITION BY user_name ORDER BY window_start)
