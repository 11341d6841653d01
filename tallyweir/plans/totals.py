"""Batch aggregations over the topic's events."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.time import DAY
from tallyweir.jobs.daily_totals import DailyTotals
from tallyweir.jobs.replay import CorrectableTotals
from tallyweir.operators import sketches, totals
from tallyweir.operators.decode import decode_valid_events
from tallyweir.sinks.parquet import store
from tallyweir.sources.increments import split_by_time
from tallyweir.sources.tables import TOPIC_MESSAGES
from tallyweir.workspace import new_scratch_path


def windowed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total per 5-second window, along with its JSON output line."""
    return totals.with_json_line(
        totals.compute_window_totals(_load_events(spark, data_dir))
    )


def windowed_totals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total per arrival date."""
    return totals.compute_window_totals(_load_events(spark, data_dir), DAY)


def windowed_totals_wrap32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap window totals to int32 for consumers that expect it, and flag overflows."""
    return totals.wrap_to_int32(
        totals.compute_window_totals(_load_events(spark, data_dir))
    )


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total over the whole topic, along with its display string."""
    return totals.compute_lifetime_totals(_load_events(spark, data_dir))


def totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by minute, hour and day, per user and across all users."""
    return totals.roll_up_totals(_load_events(spark, data_dir))


def top_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by total for each hour."""
    top_users = totals.get_top_users(_load_events(spark, data_dir))
    return top_users.withColumnRenamed("period_start", "hour_start")


def lateness_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that event-time windows would drop per day at several watermark delays."""
    return totals.compute_lateness_by_delay(_load_events(spark, data_dir))


def daily_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge totals per event date into a table in two incremental loads, so late events update it."""
    table = DailyTotals(spark, new_scratch_path(spark, "daily-totals"))
    for increment in split_by_time(
        TOPIC_MESSAGES.load(spark, data_dir), "arrived_ts", 2, unit=DAY
    ):
        table.merge(increment)
    return table.read()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead-letter messages with misnamed fields and return the window totals that change."""
    correctable_totals = CorrectableTotals(spark, new_scratch_path(spark, "replay"))
    correctable_totals.load(TOPIC_MESSAGES.load(spark, data_dir))
    correctable_totals.replay()
    return correctable_totals.corrections()


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hour, day and week from stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_user_sketches(_load_events(spark, data_dir))
    return sketches.estimate_active_users(
        store(hourly_sketches, new_scratch_path(spark, "user-summaries"))
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who send at least one percent of a day's events."""
    return sketches.find_heavy_hitters(_load_events(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_events(TOPIC_MESSAGES.load(spark, data_dir))
