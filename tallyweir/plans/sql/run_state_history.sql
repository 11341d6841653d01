WITH marked AS (
    SELECT *, row_number() OVER run = 1 OR state IS DISTINCT FROM lag(state) OVER run AS opens
    FROM (SELECT DISTINCT job_id, resource_version, changed_ts, job_status.state FROM run_statuses)
    WINDOW run AS (PARTITION BY job_id ORDER BY resource_version)
), periods AS (
    SELECT job_id, period_no, state, arg_min(changed_ts, resource_version) AS from_ts,
        count(*) AS versions
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY resource_version)
            AS period_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT job_id, period_no::INTEGER AS period_no, state, from_ts,
    lead(from_ts) OVER (PARTITION BY job_id ORDER BY period_no) AS to_ts, versions,
    floor((epoch_us(to_ts) - epoch_us(from_ts)) / 1000)::BIGINT AS held_ms
FROM periods
