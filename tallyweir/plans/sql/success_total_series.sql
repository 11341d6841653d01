-- uses: error_dashboard_job
SELECT step_ts, success_total AS total FROM error_dashboard_job WHERE success_total IS NOT NULL
