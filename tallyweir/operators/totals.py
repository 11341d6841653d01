"""Aggregate decoded events into totals per user and period.

Input events must have ``user_name``, ``counter`` and ``arrived_ts``. All aggregations run
partially before the shuffle, so a user who sends most of the events does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.numbers import zero_if_null, sum_if, wrap_int32
from tallyweir.functions.text import format_total_display, format_total_json
from tallyweir.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    period_index,
    shift_timestamp,
    utc_date,
)

WINDOW = timedelta(seconds=5)
CANDIDATE_WATERMARK_DELAYS = (
    0 * SECOND,
    5 * SECOND,
    30 * SECOND,
    MINUTE,
    10 * MINUTE,
    HOUR,
    DAY,
)


def compute_window_totals(
    events: DataFrame,
    window_duration: timedelta = WINDOW,
    by: Sequence[Column | str] = ("user_name",),
    time: Column | str = "arrived_ts",
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``total``, ``events`` and ``aggregates`` per key and epoch-aligned tumbling window."""
    return events.groupBy(
        floor_time(time, window_duration).alias("window_start"), *by
    ).agg(F.sum("counter").alias("total"), F.count("*").alias("events"), *aggregates)


def with_json_line(totals: DataFrame) -> DataFrame:
    """Add ``json_line``, the total serialized as JSON for publishing."""
    return totals.withColumn(
        "json_line", format_total_json(F.col("user_name"), F.col("total"))
    )


def wrap_to_int32(totals: DataFrame) -> DataFrame:
    """Simulate overflow in a consumer's 32-bit accumulator, keeping the ``exact_total`` too."""
    return totals.select(
        "window_start",
        "user_name",
        wrap_int32(F.col("total")).alias("total"),
        F.col("total").alias("exact_total"),
    ).withColumn("wrapped", F.expr("total <> exact_total"))


def compute_lifetime_totals(events: DataFrame) -> DataFrame:
    """Compute each user's total over all events, with a human-readable ``display`` column."""
    return (
        events.groupBy("user_name")
        .agg(
            F.sum("counter").alias("total"),
            F.count("*").alias("events"),
            F.min("arrived_ts").alias("first_ts"),
            F.max("arrived_ts").alias("last_ts"),
        )
        .withColumn("display", format_total_display(F.col("user_name"), F.col("total")))
    )


def compute_totals_by_event_day(events: DataFrame) -> DataFrame:
    """Compute totals per user and event day; ``loads`` counts the contributing arrival days."""
    load_totals = events.groupBy(
        utc_date(F.coalesce("sent_ts", "arrived_ts")).alias("event_day"),
        "user_name",
        utc_date("arrived_ts").alias("last_load_day"),
    ).agg(F.sum("counter").alias("total"), F.count("*").alias("events"))
    return add_daily_totals(load_totals.withColumn("loads", F.lit(1)))


def add_daily_totals(parts: DataFrame) -> DataFrame:
    """Merge partial results of :func:`compute_totals_by_event_day` from different loads."""
    return parts.groupBy("event_day", "user_name").agg(
        *[F.sum(name).alias(name) for name in ("total", "events", "loads")],
        F.max("last_load_day").alias("last_load_day"),
    )


def roll_up_totals(events: DataFrame) -> DataFrame:
    """Roll up totals by minute, hour and day, per user and for all users (null ``user_name``).

    ``windows`` counts the distinct 5-second windows with an event. The twelve windows of a minute
    are tracked in a bitmask, which can be merged across users without a distinct count.
    """
    bit_index = F.pmod(
        period_index("arrived_ts", WINDOW), F.lit(MINUTE // WINDOW)
    ).cast("int")
    minute_totals = (
        events.select(
            floor_time("arrived_ts", MINUTE).alias("minute"),
            F.explode(F.array("user_name", F.lit(None))).alias("user_name"),
            "counter",
            F.call_function("shiftleft", F.lit(1), bit_index).alias("window_bits"),
        )
        .groupBy("minute", "user_name")
        .agg(
            F.sum("counter").alias("total"),
            F.count("*").alias("events"),
            F.bit_count(F.bit_or("window_bits")).alias("windows"),
        )
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("minute", duration).alias("period_start"),
        )
        for grain, duration in (("minute", MINUTE), ("hour", HOUR), ("day", DAY))
    ]
    return (
        minute_totals.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "user_name")
        .agg(*[F.sum(name).alias(name) for name in ("total", "events", "windows")])
    )


def get_top_users(
    events: DataFrame, period: timedelta = HOUR, size: int = 10
) -> DataFrame:
    """Return the top ``size`` users by total in each period, breaking ties by name.

    The rank filter lets Spark keep only each partition's top rows before the shuffle. The
    period's overall event count comes from a grand total row that sorts first in the same window.
    """
    rollup_events = events.withColumn(
        "user_name", F.explode(F.array("user_name", F.lit(None)))
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        F.col("user_name").isNotNull(), F.desc("total"), "user_name"
    )
    return (
        compute_window_totals(rollup_events, period)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= size + 1)
        .withColumn("all_events", F.first("events").over(rank_window))
        .where("user_name IS NOT NULL")
        .selectExpr(
            "window_start AS period_start",
            "place - 1 AS rank_no",
            "user_name",
            "total",
            "events",
            "events / all_events AS event_share",
        )
    )


def is_late(
    sent_ts: Column | str,
    watermark_delay: timedelta,
    window_duration: timedelta = WINDOW,
) -> Column:
    """Check if an event arrived at least ``watermark_delay`` after its ``sent_ts`` window ended."""
    return F.col("arrived_ts") >= shift_timestamp(
        floor_time(sent_ts, window_duration), window_duration + watermark_delay
    )


def compute_lateness_by_delay(
    events: DataFrame,
    watermark_delays: Sequence[timedelta] = CANDIDATE_WATERMARK_DELAYS,
) -> DataFrame:
    """Measure the late data that event-time windows would drop, per arrival day and delay."""
    lateness_stats = []
    for delay in watermark_delays:
        late = is_late(F.coalesce("sent_ts", "arrived_ts"), delay)
        lateness_stats.append(
            F.struct(
                F.lit(delay // SECOND).alias("wait_s"),
                F.count_if(late).alias("late_events"),
                zero_if_null(sum_if(late, "counter")).alias("late_total"),
            )
        )
    return (
        events.groupBy(utc_date("arrived_ts").alias("arrival_day"))
        .agg(F.count("*").alias("events"), F.array(*lateness_stats).alias("losses"))
        .select("arrival_day", "events", F.inline("losses"))
        .withColumn("late_share", F.expr("late_events / events"))
    )
