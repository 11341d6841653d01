-- uses: windowed_events
SELECT grain, date_trunc(grain, arrived_ts) AS period_start, user_name,
    sum(counter)::BIGINT AS total, count(*) AS events, count(DISTINCT window_start) AS windows
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM windowed_events)
GROUP BY grain, period_start, ROLLUP (user_name)
