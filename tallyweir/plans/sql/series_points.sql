-- Every sample is offered to all steps within its lookback, and the newest one wins.
WITH offers AS (
    SELECT *, (epoch_us(sample_ts) // 5000000 + unnest(range(61))) * 5000000 AS step_us
    FROM metric_samples
)
SELECT metric, deployment, job_id, task_id, make_timestamptz(step_us) AS step_ts,
    arg_max_null(sample_value, sample_ts) AS value
FROM offers
WHERE step_us - epoch_us(sample_ts) BETWEEN 0 AND 299999999
    AND step_us <= (SELECT epoch_us(max(sample_ts)) FROM metric_samples)
GROUP BY metric, deployment, job_id, task_id, step_us
HAVING value IS NOT NULL
