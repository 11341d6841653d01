-- uses: task_ticks
SELECT sample_ts AS step_ts, sum(successes)::BIGINT AS success_total,
    sum(errors)::BIGINT AS error_total, count(DISTINCT job_id) AS running_jobs,
    count(*) FILTER (errors > 0) AS erring_tasks, if(max(errors) > 0, 'red', 'green') AS level
FROM task_ticks
GROUP BY sample_ts
