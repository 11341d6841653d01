-- uses: error_dashboard_job
SELECT step_ts, error_total AS total FROM error_dashboard_job WHERE error_total IS NOT NULL
