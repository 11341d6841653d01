SELECT group_name, partition_no, committed_ts,
    lag(max(next_offset)) OVER (PARTITION BY group_name, partition_no ORDER BY committed_ts)
        AS from_offset,
    max(next_offset) AS to_offset, from_offset - to_offset AS again
FROM consumer_commits
WHERE next_offset IS NOT NULL
GROUP BY group_name, partition_no, committed_ts
QUALIFY again > 0
