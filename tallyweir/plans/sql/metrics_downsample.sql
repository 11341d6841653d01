SELECT metric, deployment, job_id, task_id, time_bucket(INTERVAL 5 MINUTE, sample_ts) AS period_start,
    count(sample_value) AS samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
    avg(sample_value) AS mean_value, arg_max(sample_value, sample_ts) AS last_value,
    arg_max_null(sample_value, sample_ts) IS NULL AS ended
FROM (SELECT DISTINCT * FROM metric_samples)
GROUP BY ALL
