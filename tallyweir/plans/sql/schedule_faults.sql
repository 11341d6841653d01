WITH minutes AS (
    SELECT *, lead(slot) OVER (PARTITION BY deployment ORDER BY slot) AS next_slot
    FROM (
        SELECT deployment, date_trunc('minute', created_ts) AS slot, count(*) AS n
        FROM run_submissions
        WHERE submitted_by = 'cron'
        GROUP BY ALL
    )
)
SELECT deployment, slot AS from_minute, 'doubled' AS kind, n - 1 AS amount FROM minutes WHERE n > 1
UNION ALL
SELECT deployment, slot + INTERVAL 1 MINUTE, 'missed', date_diff('minute', slot, next_slot) - 1
FROM minutes
WHERE next_slot > slot + INTERVAL 1 MINUTE
