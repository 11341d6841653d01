-- uses: decoded_messages
WITH reasons AS (
    SELECT date_trunc('hour', arrived_ts) AS hour_start, reason, count(*) AS n
    FROM decoded_messages
    GROUP BY ALL
), hours AS (
    SELECT hour_start, sum(n)::BIGINT AS messages,
        sum(if(reason = 'ok', 0, n)) / sum(n) AS reject_share,
        first(reason ORDER BY n DESC, reason) FILTER (reason <> 'ok') AS top_reason
    FROM reasons
    GROUP BY hour_start
    HAVING sum(n) >= 20
), centred AS (
    SELECT *, reject_share - (SELECT median(reject_share) FROM hours) AS excess FROM hours
)
SELECT hour_start, messages, reject_share,
    excess / (SELECT nullif(median(abs(excess)), 0) FROM centred) AS score, top_reason
FROM centred
