-- uses: counted_runs
SELECT job_id, deployment,
    'Error handling with Prometheus and S3 at ' || strftime(created_ts, '%a %b %d %H:%M:%S UTC %Y')
        AS run_name,
    state, duration_ms, success_count, error_count
FROM counted_runs
