"""Linear regression of run duration on load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.runs import FINISHED, task_slots

MIN_RUNS = 3


def fit_duration_model(runs_with_counts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of finished runs' duration on records per task, per release.

    The fit is null with fewer than three runs or a constant load; ``r_squared`` is also null when
    all durations are equal.
    """
    can_fit = f"count(*) >= {MIN_RUNS} AND min(load) < max(load)"
    has_variance = "min(duration_ms) < max(duration_ms)"
    return (
        runs_with_counts.where(f"state = '{FINISHED}' AND duration_ms IS NOT NULL")
        .withColumn("load", F.expr("success_count + error_count") / task_slots())
        .groupBy("jar_version")
        .agg(
            F.count("*").alias("runs"),
            F.expr(
                f"if({can_fit}, regr_intercept(duration_ms, load), NULL) AS base_ms"
            ),
            F.expr(
                f"if({can_fit}, regr_slope(duration_ms, load), NULL) AS ms_per_record"
            ),
            F.expr(
                f"if({can_fit} AND {has_variance}, regr_r2(duration_ms, load), NULL) AS r_squared"
            ),
        )
    )
