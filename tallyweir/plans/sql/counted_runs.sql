-- uses: run_table_upsert, outcome_counters
SELECT * EXCLUDE (good, bad), coalesce(good, 0)::BIGINT AS success_count,
    coalesce(bad, 0)::BIGINT AS error_count
FROM run_submissions
LEFT JOIN run_table_upsert USING (job_id)
LEFT JOIN (
    SELECT job_id, sum(success_counter) AS good, sum(error_counter) AS bad
    FROM outcome_counters
    GROUP BY job_id
) USING (job_id)
