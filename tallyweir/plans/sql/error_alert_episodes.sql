-- uses: error_occurred
WITH marked AS (
    SELECT *, sum(errors) OVER (PARTITION BY deployment, step_ts) AS step_errors,
        epoch_us(step_ts) // 5000000 - dense_rank() OVER (PARTITION BY deployment ORDER BY step_ts)
            AS episode
    FROM error_occurred
)
SELECT deployment, min(step_ts) AS first_step_ts, max(step_ts) AS last_step_ts,
    max(step_errors)::BIGINT AS peak_errors, count(DISTINCT job_id) AS runs
FROM marked
GROUP BY deployment, episode
