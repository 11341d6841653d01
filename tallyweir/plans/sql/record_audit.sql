-- uses: judged_records
SELECT record_id, job_id, task_id, read_ts AS logged_ts, if(is_bad, 'ERROR', 'INFO') AS level,
    if(
        is_bad,
        'Processing Row ''' || coalesce(record_text, 'null') || ''' failed',
        'Row ''' || record_text || ''' processed successfully'
    ) AS message
FROM judged_records
