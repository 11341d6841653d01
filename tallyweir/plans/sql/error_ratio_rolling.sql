-- uses: counter_increase
WITH trailing_rows AS (
    SELECT now.*, past.increase, past.metric = 'error_counter' AS is_error,
        past.minute_start >= now.minute_start - INTERVAL 4 MINUTE AS is_recent
    FROM (SELECT DISTINCT deployment, minute_start FROM counter_increase) now
    JOIN counter_increase past ON past.deployment = now.deployment
        AND past.minute_start BETWEEN now.minute_start - INTERVAL 59 MINUTE AND now.minute_start
)
SELECT deployment, minute_start,
    sum(if(is_recent AND is_error, increase, 0))::BIGINT AS errors_5m,
    sum(if(is_recent AND NOT is_error, increase, 0))::BIGINT AS successes_5m,
    errors_5m / nullif(errors_5m + successes_5m, 0) AS ratio_5m,
    sum(if(is_error, increase, 0)) / nullif(sum(increase), 0) AS ratio_60m
FROM trailing_rows
GROUP BY deployment, minute_start
