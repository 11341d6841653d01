-- uses: judged_records
SELECT job_id, task_id, count(*) FILTER (NOT is_bad) AS success_counter,
    count(*) FILTER (is_bad) AS error_counter
FROM judged_records
GROUP BY job_id, task_id
