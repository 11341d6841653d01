-- uses: run_table_upsert
WITH RECURSIVE failed AS (
    SELECT job_id, rerun_of, deployment, end_ts
    FROM run_submissions
    JOIN run_table_upsert USING (job_id)
    WHERE state = 'FAILED'
), links AS (
    SELECT a.job_id AS here, b.job_id AS there
    FROM failed a
    JOIN failed b ON a.rerun_of = b.job_id OR b.rerun_of = a.job_id
        OR (a.deployment = b.deployment AND abs(epoch_us(a.end_ts) - epoch_us(b.end_ts)) <= 120000000)
), reachable (job_id, other) AS (
    SELECT job_id, job_id FROM failed
    UNION
    SELECT job_id, there FROM reachable JOIN links ON here = other
)
SELECT r.job_id, min(other) AS incident_id, count(*) AS incident_runs,
    min(end_ts) AS first_failure_ts, max(end_ts) AS last_failure_ts
FROM reachable r
JOIN failed ON failed.job_id = other
GROUP BY r.job_id
