-- uses: judged_records
SELECT date_trunc('minute', read_ts) AS minute_start, deployment, jar_version,
    count(*) FILTER (NOT is_bad) AS successes, count(*) FILTER (is_bad) AS errors,
    count(*) FILTER (is_bad) / count(*) AS error_share
FROM judged_records
LEFT JOIN run_submissions USING (job_id)
GROUP BY 1, 2, 3
