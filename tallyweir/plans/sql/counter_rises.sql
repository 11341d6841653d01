SELECT *, lag(sample_value) OVER series AS previous,
    coalesce(sample_value < previous, false) AS is_reset,
    if(previous IS NULL OR is_reset, sample_value, sample_value - previous) AS rise
FROM (SELECT DISTINCT * FROM metric_samples WHERE sample_value IS NOT NULL)
WHERE metric IN ('error_counter', 'success_counter')
WINDOW series AS (PARTITION BY metric, deployment, job_id, task_id ORDER BY sample_ts)
