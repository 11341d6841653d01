-- uses: windowed_totals, repaired_texts, decoded(repaired_texts)
SELECT window_start, user_name, total AS old_total, recovered,
    (coalesce(total, 0) + added)::BIGINT AS new_total
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, arrived_ts) AS window_start, user_name,
        count(*) AS recovered, sum(counter) AS added
    FROM decoded_repaired_texts
    WHERE reason = 'ok'
    GROUP BY ALL
)
LEFT JOIN windowed_totals USING (window_start, user_name)
