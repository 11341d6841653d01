-- uses: judged_records
SELECT record_id, job_id, task_id, if(is_bad, 'errors', 'data') AS route,
    strftime(read_ts, '%Y-%m-%d--%H') AS bucket,
    if(is_bad, 'Invalid Row: ', 'Processed: ') || coalesce(record_text, 'null') AS line
FROM judged_records
