SELECT partition_no, lag(offset_no) OVER w + 1 AS first_missing,
    offset_no - lag(offset_no) OVER w - 1 AS missing,
    lag(arrived_ts) OVER w AS before_ts, arrived_ts AS after_ts
FROM topic_messages
WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY missing > 0
