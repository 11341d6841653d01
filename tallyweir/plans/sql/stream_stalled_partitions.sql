WITH silences AS (
    SELECT partition_no, arrived_ts AS silent_from,
        lead(arrived_ts) OVER (PARTITION BY partition_no ORDER BY arrived_ts) AS resumed_ts,
        epoch_us(coalesce(resumed_ts, max(arrived_ts) OVER ())) - epoch_us(arrived_ts) AS silent_us
    FROM (SELECT DISTINCT partition_no, arrived_ts FROM topic_messages)
)
SELECT partition_no, silent_from, resumed_ts, silent_us // 1000000 AS silent_s
FROM silences
WHERE silent_us > 1800000000
