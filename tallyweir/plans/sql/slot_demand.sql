-- uses: run_table_upsert
WITH held AS (
    SELECT deployment, job_id, start_ts, end_ts, duration_ms, greatest(parallelism, 1) AS slots
    FROM run_submissions
    JOIN run_table_upsert USING (job_id)
    WHERE duration_ms > 0
), at_starts AS (
    SELECT a.deployment, a.job_id, a.start_ts, a.slots * a.duration_ms AS slot_ms,
        sum(b.slots) AS slots_held, count(*) AS runs_active
    FROM held a
    JOIN held b ON a.deployment = b.deployment AND b.start_ts <= a.start_ts AND a.start_ts < b.end_ts
    GROUP BY ALL
)
SELECT deployment, count(*) AS runs, max(slots_held)::BIGINT AS peak_slots,
    first(start_ts ORDER BY slots_held DESC, start_ts) AS peak_ts, max(runs_active) AS peak_runs,
    ceil(max(slots_held) / 2)::BIGINT AS workers, sum(slot_ms)::BIGINT AS slot_ms
FROM at_starts
GROUP BY deployment
