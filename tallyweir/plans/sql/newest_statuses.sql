SELECT * FROM run_statuses
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY resource_version DESC) = 1
