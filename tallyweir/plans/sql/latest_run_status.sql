-- uses: newest_statuses, run_table_upsert
SELECT deployment, job_id, created_ts,
    row_number() OVER (ORDER BY created_ts DESC, job_id DESC) = 1 AS is_newest,
    state, job_name, start_ts, end_ts, job_status.checkpoint_path AS checkpoint_path, error_text
FROM run_submissions
LEFT JOIN run_table_upsert USING (job_id)
LEFT JOIN newest_statuses USING (job_id)
QUALIFY row_number() OVER (PARTITION BY deployment ORDER BY created_ts DESC, job_id DESC) = 1
