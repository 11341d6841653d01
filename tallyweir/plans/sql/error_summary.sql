-- uses: series_points
SELECT deployment, job_id, task_id, step_ts, value AS errors
FROM series_points
WHERE metric = 'error_counter'
