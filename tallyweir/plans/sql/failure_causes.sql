-- uses: newest_statuses, run_table_upsert
SELECT jar_version, nullif(regexp_extract(error_text, '^([\w$.]+)(:|\n|$)', 1), '') AS cause,
    count(*) AS runs, min(end_ts) AS first_failure_ts, max(end_ts) AS last_failure_ts,
    first(job_id ORDER BY end_ts DESC, job_id DESC) AS last_job_id
FROM run_table_upsert
JOIN newest_statuses USING (job_id)
LEFT JOIN run_submissions USING (job_id)
WHERE state = 'FAILED'
GROUP BY 1, 2
