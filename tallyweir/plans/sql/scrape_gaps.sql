WITH neighbours AS (
    SELECT *, lead(sample_ts) OVER series AS gap_end,
        epoch_us(gap_end) - epoch_us(sample_ts) AS distance
    FROM (SELECT DISTINCT * FROM metric_samples)
    WINDOW series AS (PARTITION BY metric, deployment, job_id, task_id ORDER BY sample_ts)
)
SELECT metric, deployment, job_id, task_id, sample_ts AS gap_start, gap_end,
    (distance + 2500000) // 5000000 - 1 AS missed, distance > 300000000 AS beyond_lookback
FROM neighbours
WHERE sample_value IS NOT NULL AND distance >= 7500000
