-- uses: series_points
WITH labelled AS (
    SELECT metric, step_ts, value, series_points.deployment, coalesce(job_id, '') AS job_id,
        coalesce(task_id::TEXT, '') AS task_id, coalesce(jar_version, '') AS jar_version,
        coalesce(submitted_by, '') AS submitted_by
    FROM series_points
    LEFT JOIN run_submissions USING (job_id)
), shown AS (
    SELECT 'release_errors' AS panel, json_object('jar_version', jar_version) AS labels, *
    FROM labelled
    WHERE metric = 'error_counter' AND submitted_by <> 'manual'
    UNION ALL
    SELECT 'manual_errors', json_object('deployment', deployment, 'job_id', job_id), *
    FROM labelled
    WHERE metric = 'error_counter' AND submitted_by = 'manual'
    UNION ALL
    SELECT 'task_successes', json_object('jar_version', jar_version, 'task_id', task_id), *
    FROM labelled
    WHERE metric = 'success_counter' AND regexp_full_match(jar_version, '2[.][34][.][0-9]+')
)
SELECT panel, labels::TEXT AS labels, step_ts, sum(value)::BIGINT AS total, count(*) AS series
FROM shown
GROUP BY ALL
