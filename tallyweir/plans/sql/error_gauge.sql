-- uses: error_occurred
SELECT time_bucket(INTERVAL 5 MINUTE, step_ts + INTERVAL 295 SECOND) AS range_end,
    step_ts, deployment, job_id, task_id, errors, if(errors >= 1, 'red', 'green') AS level
FROM error_occurred
QUALIFY 1 = row_number() OVER (
    PARTITION BY range_end
    ORDER BY step_ts DESC, job_id DESC NULLS LAST, task_id DESC NULLS LAST, deployment DESC
)
