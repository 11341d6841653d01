-- uses: run_table_upsert
SELECT erring.*, jar_version, state
FROM (
    SELECT deployment, job_id, task_id, min(sample_ts) FILTER (sample_value > 0) AS first_error_ts,
        max(sample_value) AS peak_errors, arg_max(sample_value, sample_ts) AS last_errors
    FROM metric_samples
    WHERE metric = 'error_counter'
    GROUP BY deployment, job_id, task_id
    HAVING peak_errors > 0
) erring
LEFT JOIN run_submissions s ON s.job_id = erring.job_id
LEFT JOIN run_table_upsert r ON r.job_id = erring.job_id
