-- uses: task_ticks
SELECT unnest(['success_counter', 'error_counter']) AS metric, job_id, task_id, sample_ts,
    unnest([successes, errors]) AS sample_value
FROM task_ticks
