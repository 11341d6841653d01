"""Approximate aggregations using bounded-size sketches, which merge without shuffling events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.time import (
    DAY,
    HOUR,
    MILLISECOND,
    elapsed_units,
    floor_time,
    utc_date,
    week_start,
)

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch with n counters overestimates by at most 3.5 / n of all events.
_COUNTERS_PER_HEAVY_USER = 40
# Number of groups in the first stage of merging a day's sketches (one per input task).
_MERGE_GROUPS = 256


def build_hourly_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per hour, with the exact event count."""
    # Hash user names first because the sketch ignores empty strings.
    return events.groupBy(floor_time("arrived_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(F.xxhash64("user_name"), _HLL_BITS).alias("summary"),
    )


def estimate_active_users(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per hour, day and week by merging the hourly sketches."""
    periods = F.stack(
        F.lit(3),
        *(F.lit("hour"), F.col("hour_start")),
        *(F.lit("day"), floor_time("hour_start", DAY)),
        *(F.lit("week"), week_start("hour_start")),
    )
    return (
        hourly_sketches.select(
            "events", "summary", periods.alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("users"),
        )
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of send-to-arrival latency per arrival day and partition."""
    return (
        messages.where("sent_ts IS NOT NULL")
        .withColumn("delay_ms", elapsed_units("sent_ts", "arrived_ts", MILLISECOND))
        .groupBy(utc_date("arrived_ts").alias("arrival_day"), "partition_no")
        .agg(
            F.count("*").alias("messages"),
            F.min("delay_ms").alias("min_ms"),
            F.percentile_approx(
                "delay_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
            ).alias("q"),
            F.max("delay_ms").alias("max_ms"),
        )
        .selectExpr(
            "arrival_day",
            "partition_no",
            "messages",
            "min_ms",
            "q[0] AS p50_ms",
            "q[1] AS p95_ms",
            "q[2] AS p99_ms",
            "max_ms",
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the users who send at least ``min_share`` of a day's events, with estimated counts.

    There are no false negatives, and no user below half of ``min_share`` is returned: the
    threshold is 75% of ``min_share``, and its margin to both bounds far exceeds the sketch error.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(_COUNTERS_PER_HEAVY_USER / min_share)
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    top_k_expr = f"approx_top_k_estimate(sketch, {top_k})"
    return (
        events.withColumns(
            {"arrival_day": utc_date("arrived_ts"), "merge_group": merge_group}
        )
        .groupBy("arrival_day", "merge_group")
        .agg(
            F.count("*").alias("events"),
            F.expr(
                f"approx_top_k_accumulate(user_name, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("arrival_day")
        .agg(
            F.sum("events").alias("day_events"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "arrival_day", f"inline({top_k_expr}) AS (user_name, events)", "day_events"
        )
        .where(F.col("events") >= 0.75 * min_share * F.col("day_events"))
    )
