-- uses: decoded_messages
SELECT arrived_ts::DATE AS arrival_day, partition_no,
    count(*) FILTER (reason = 'ok') AS events, count(*) FILTER (reason <> 'ok') AS quarantined,
    coalesce(sum(counter), 0)::BIGINT AS counter_sum, max(offset_no) AS last_offset
FROM decoded_messages
GROUP BY 1, 2
