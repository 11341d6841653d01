-- uses: run_table_upsert
SELECT job_id, r.state,
    arg_max(job_status.checkpoint_path, s.resource_version) AS checkpoint_path,
    arg_max(job_status.savepoint_history[-1], s.resource_version) AS savepoint_path
FROM run_table_upsert r
JOIN run_statuses s USING (job_id)
WHERE r.state IN ('FAILED', 'CANCELED')
GROUP BY job_id, r.state
