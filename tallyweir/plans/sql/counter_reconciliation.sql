-- uses: outcome_counters, counter_increase
WITH scraped AS (
    SELECT job_id, task_id,
        (sum(increase) FILTER (metric = 'success_counter'))::BIGINT AS success_scraped,
        (sum(increase) FILTER (metric = 'error_counter'))::BIGINT AS error_scraped
    FROM counter_increase
    WHERE job_id IS NOT NULL AND task_id IS NOT NULL
    GROUP BY job_id, task_id
)
SELECT job_id, task_id, coalesce(success_counter, 0) AS success_records,
    coalesce(error_counter, 0) AS error_records, success_scraped, error_scraped,
    CASE
        WHEN success_scraped IS NULL AND error_scraped IS NULL THEN 'unscraped'
        WHEN coalesce(success_scraped, 0) = success_records
            AND coalesce(error_scraped, 0) = error_records THEN 'match'
        WHEN success_scraped > success_records OR error_scraped > error_records THEN 'over'
        ELSE 'short'
    END AS verdict
FROM outcome_counters
FULL JOIN scraped USING (job_id, task_id)
