-- uses: judged_records
WITH ticks AS (
    SELECT job_id, task_id, make_timestamptz(5000000 * unnest(generate_series(
        (epoch_us(min(read_ts)) + 4999999) // 5000000,
        (epoch_us(greatest(max(read_ts), min(read_ts) + INTERVAL 60 SECOND)) + 4999999) // 5000000
    ))) AS sample_ts
    FROM judged_records
    GROUP BY job_id, task_id
)
SELECT job_id, task_id, sample_ts,
    count(*) FILTER (NOT is_bad) AS successes, count(*) FILTER (is_bad) AS errors
FROM ticks
JOIN judged_records USING (job_id, task_id)
WHERE read_ts <= sample_ts
GROUP BY job_id, task_id, sample_ts
