-- uses: run_table_upsert
WITH steps AS (
    SELECT make_timestamptz(5000000 * unnest(generate_series(
        (epoch_us(min(changed_ts)) + 4999999) // 5000000, epoch_us(max(changed_ts)) // 5000000
    ))) AS step_ts
    FROM run_statuses
)
SELECT step_ts, count(*) AS running_jobs
FROM steps
JOIN run_table_upsert ON start_ts <= step_ts AND step_ts < coalesce(end_ts, 'infinity')
GROUP BY step_ts
