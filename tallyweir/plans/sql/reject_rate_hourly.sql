-- uses: decoded_messages
SELECT date_trunc('hour', arrived_ts) AS hour_start, partition_no, count(*) AS messages,
    count(*) FILTER (reason = 'ok') AS accepted,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'unknown_field') AS unknown_field,
    count(*) FILTER (reason = 'bad_type') AS bad_type,
    count(*) FILTER (reason = 'null_key') AS null_key,
    count(*) FILTER (reason <> 'ok') / count(*) AS reject_share
FROM decoded_messages
GROUP BY 1, 2
