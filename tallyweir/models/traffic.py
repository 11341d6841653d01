"""Forecast each partition's hourly message count.

The model is multiplicative: a partition's mean level, times an hour-of-day weight, times a
day-of-week weight. The seasonal weights are shared across partitions so that bursts from
individual users do not skew them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.time import HOUR, period_index
from tallyweir.workspace import materialize

# Additive smoothing: shrink each weekday's weight toward 1 by adding this many average days.
_PRIOR_DAYS = 0.25


def count_hourly_messages(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per partition, ``day`` since the epoch and ``hour`` of day, in UTC."""
    return (
        messages.groupBy(
            "partition_no", period_index("arrived_ts", HOUR).alias("hour_no")
        )
        .count()
        .selectExpr(
            "partition_no",
            "floor(hour_no / 24) AS day",
            "pmod(hour_no, 24) AS hour",
            "count AS messages",
        )
    )


def forecast_day(history: DataFrame, first_day: int, day: int) -> DataFrame:
    """Forecast the 24 hours of ``day`` from the hourly counts since ``first_day``."""
    num_days = max(day - first_day, 1)
    total_messages = history.agg(F.sum("messages")).scalar()
    weekday_total = (
        history.where(f"pmod({day} - day, 7) = 0").agg(F.sum("messages")).scalar()
    )
    weekday_weight = (
        F.coalesce(weekday_total, F.lit(0)) / (total_messages / num_days) + _PRIOR_DAYS
    ) / (num_days // 7 + _PRIOR_DAYS)
    hour_weights = history.groupBy("hour").agg(
        (F.sum("messages") / total_messages).alias("hour_weight")
    )
    daily_means = history.groupBy("partition_no").agg(
        (F.sum("messages") / num_days).alias("per_day")
    )
    forecast = F.expr("per_day * coalesce(hour_weight, 0)") * weekday_weight
    return (
        daily_means.selectExpr("*", "explode(sequence(0L, 23L)) AS hour")
        .join(hour_weights, "hour", "left")
        .select("partition_no", "hour", forecast.alias("forecast"))
    )


def backtest_last_day(messages: DataFrame) -> DataFrame:
    """Forecast the latest day from the preceding days and join the ``actual`` counts."""
    hourly_counts = materialize(count_hourly_messages(messages), "hourly-counts")
    first_day, last_day = (
        day or 0 for day in hourly_counts.agg(F.min("day"), F.max("day")).first()
    )
    return (
        forecast_day(hourly_counts.where(f"day < {last_day}"), first_day, last_day)
        .join(
            hourly_counts.where(f"day = {last_day}"), ["partition_no", "hour"], "left"
        )
        .selectExpr(
            "partition_no",
            f"timestamp_seconds(({last_day}L * 24 + hour) * 3600) AS hour_start",
            "coalesce(messages, 0) AS actual",
            "forecast",
        )
    )
