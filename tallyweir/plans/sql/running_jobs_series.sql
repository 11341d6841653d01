-- uses: error_dashboard_job
SELECT step_ts, running_jobs AS total FROM error_dashboard_job WHERE running_jobs IS NOT NULL
