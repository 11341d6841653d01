-- uses: counted_runs
WITH fitted AS (
    SELECT jar_version, count(*) AS runs, count(*) >= 3 AND count(DISTINCT load) > 1 AS fits,
        avg(load) AS mean_load, avg(duration_ms) AS mean_ms, var_pop(load) AS load_variance,
        var_pop(duration_ms) AS ms_variance, covar_pop(duration_ms, load) AS covariance
    FROM (SELECT *, (success_count + error_count) / greatest(parallelism, 1) AS load FROM counted_runs)
    WHERE state = 'FINISHED' AND duration_ms IS NOT NULL
    GROUP BY jar_version
)
SELECT jar_version, runs,
    if(fits, mean_ms - covariance / load_variance * mean_load, NULL) AS base_ms,
    if(fits, covariance / load_variance, NULL) AS ms_per_record,
    if(fits, covariance * covariance / load_variance / nullif(ms_variance, 0), NULL) AS r_squared
FROM fitted
