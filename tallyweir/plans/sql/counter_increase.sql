-- uses: counter_rises
SELECT metric, deployment, job_id, task_id, date_trunc('minute', sample_ts) AS minute_start,
    sum(rise)::BIGINT AS increase, count(*) FILTER (is_reset) AS resets
FROM counter_rises
GROUP BY ALL
