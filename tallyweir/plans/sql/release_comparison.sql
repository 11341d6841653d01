-- uses: counted_runs
SELECT jar_version, count(*) AS runs, count(*) FILTER (state = 'FINISHED') AS finished,
    count(*) FILTER (state = 'FAILED') AS failed, failed / nullif(finished + failed, 0) AS failure_share,
    sum(success_count + error_count)::BIGINT AS records, sum(error_count)::BIGINT AS error_records,
    median(duration_ms) FILTER (state = 'FINISHED') AS median_duration_ms
FROM counted_runs
GROUP BY jar_version
