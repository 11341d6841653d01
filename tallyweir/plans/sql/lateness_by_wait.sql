-- uses: windowed_events
WITH judged AS (
    SELECT *, unnest([0, 5, 30, 60, 600, 3600, 86400]) AS wait_s,
        epoch_us(arrived_ts)
            - epoch_us(time_bucket(INTERVAL 5 SECOND, coalesce(sent_ts, arrived_ts)))
            - 5000000 AS after_end_us
    FROM windowed_events
)
SELECT arrived_ts::DATE AS arrival_day, count(*) AS events, wait_s,
    count(*) FILTER (after_end_us >= wait_s * 1000000::BIGINT) AS late_events,
    sum(if(after_end_us >= wait_s * 1000000::BIGINT, counter, 0))::BIGINT AS late_total,
    late_events / events AS late_share
FROM judged
GROUP BY arrival_day, wait_s
