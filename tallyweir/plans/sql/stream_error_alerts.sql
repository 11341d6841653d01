-- uses: counter_rises
SELECT deployment, job_id, task_id, sample_ts, sample_value AS errors, rise AS new_errors,
    is_reset AS after_reset
FROM counter_rises
WHERE metric = 'error_counter' AND rise > 0
