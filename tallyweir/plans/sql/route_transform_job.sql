-- uses: judged_records
WITH orders AS (
    SELECT *, if(
        regexp_full_match(record_text, '[^;]*;[0-9]{1,9};[0-9]{1,9}\.[0-9][0-9]'),
        string_split(record_text, ';'),
        NULL
    ) AS parts
    FROM judged_records
), outcomes AS (
    SELECT *,
        parts[2]::BIGINT * 100 // nullif((parts[3]::DECIMAL(18, 2) * 100)::BIGINT, 0) AS units,
        CASE WHEN is_bad THEN 'validation' WHEN units IS NULL THEN 'transform' END AS failed_at
    FROM orders
)
SELECT record_id, if(failed_at IS NULL, 'data', 'errors') AS route, failed_at,
    strftime(read_ts, '%Y-%m-%d--%H') AS bucket,
    if(
        failed_at IS NULL,
        'Processed: ' || parts[1] || ';' || units,
        'Invalid Row: ' || coalesce(record_text, 'null')
    ) AS line,
    count(*) OVER task - count(failed_at) OVER task AS task_successes,
    count(failed_at) OVER task AS task_errors
FROM outcomes
WINDOW task AS (PARTITION BY job_id, task_id)
