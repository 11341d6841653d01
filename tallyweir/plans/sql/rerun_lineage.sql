-- uses: run_table_upsert
WITH RECURSIVE family (job_id, root_job_id, depth) AS (
    SELECT job_id, job_id, 0
    FROM run_submissions
    WHERE rerun_of IS NULL OR rerun_of NOT IN (SELECT job_id FROM run_submissions)
    UNION ALL
    SELECT s.job_id, root_job_id, depth + 1
    FROM family
    JOIN run_submissions s ON s.rerun_of = family.job_id
), described AS (
    SELECT job_id, root_job_id, depth, count(*) OVER (PARTITION BY root_job_id) AS family_runs,
        bool_or(coalesce(state = 'FINISHED', false)) OVER (PARTITION BY root_job_id) AS family_finished
    FROM family
    LEFT JOIN run_table_upsert USING (job_id)
)
SELECT job_id, root_job_id, depth, family_runs, family_finished
FROM run_submissions
LEFT JOIN described USING (job_id)
