-- uses: run_table_upsert
WITH seen AS (
    SELECT job_id, deployment, state, greatest(
        created_ts,
        (SELECT max(changed_ts) FROM run_statuses t WHERE t.job_id = s.job_id),
        (SELECT max(sample_ts) FROM metric_samples m WHERE m.job_id = s.job_id AND sample_value NOT NULL)
    ) AS last_seen_ts, (SELECT max(changed_ts) FROM run_statuses) AS now_ts
    FROM run_submissions s
    LEFT JOIN run_table_upsert USING (job_id)
    WHERE coalesce(state, '') NOT IN ('FINISHED', 'FAILED', 'CANCELED')
)
SELECT job_id, deployment, state, last_seen_ts,
    (epoch_us(now_ts) - epoch_us(last_seen_ts)) // 1000000 AS silent_s
FROM seen
WHERE last_seen_ts < now_ts - INTERVAL 10 MINUTE
