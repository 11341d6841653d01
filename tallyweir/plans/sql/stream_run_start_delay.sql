SELECT s.job_id, deployment, created_ts, min(changed_ts) AS running_ts,
    (epoch_us(min(changed_ts)) - epoch_us(created_ts)) // 1000 AS delay_ms,
    min(changed_ts) IS NULL AS overdue
FROM run_submissions s
LEFT JOIN run_statuses t ON t.job_id = s.job_id AND job_status.state = 'RUNNING'
    AND changed_ts BETWEEN created_ts AND created_ts + INTERVAL 2 MINUTE
GROUP BY s.job_id, deployment, created_ts
