-- uses: series_points
SELECT step_ts,
    (sum(value) FILTER (metric = 'error_counter'))::BIGINT AS error_total,
    (sum(value) FILTER (metric = 'success_counter'))::BIGINT AS success_total,
    (sum(value) FILTER (metric = 'num_running_jobs'))::BIGINT AS running_jobs,
    count(*) FILTER (metric = 'error_counter' AND value > 0) AS erring_series
FROM series_points
WHERE metric IN ('error_counter', 'success_counter', 'num_running_jobs')
GROUP BY step_ts
