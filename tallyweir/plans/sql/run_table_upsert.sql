-- uses: newest_statuses
WITH typed AS (
    SELECT *, job_status.state AS state, list_transform(
        [job_status.start_time, job_status.update_time],
        lambda millis: make_timestamptz(
            1000 * try_cast(regexp_extract(millis, '^[0-9]{1,13}$') AS BIGINT)
        )
    ) AS times
    FROM newest_statuses
)
SELECT job_id, resource_version, state, job_status.job_name AS job_name, times[1] AS start_ts,
    if(state IN ('FINISHED', 'FAILED', 'CANCELED'), coalesce(times[2], changed_ts), NULL) AS end_ts,
    floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000)::BIGINT AS duration_ms
FROM typed
