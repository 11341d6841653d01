SELECT group_name, c.partition_no, committed_ts, next_offset,
    max(offset_no) + 1 AS end_offset,
    greatest(max(offset_no) + 1 - next_offset, 0) AS lag_offsets,
    coalesce(
        (epoch_us(committed_ts) - epoch_us(min(arrived_ts) FILTER (offset_no >= next_offset))) // 1000,
        0
    ) AS lag_ms
FROM (SELECT DISTINCT * FROM consumer_commits WHERE next_offset IS NOT NULL) c
LEFT JOIN topic_messages m ON m.partition_no = c.partition_no AND arrived_ts <= committed_ts
GROUP BY group_name, c.partition_no, committed_ts, next_offset
