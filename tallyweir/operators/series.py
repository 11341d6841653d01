"""Metric time series: generate counter samples and analyse scraped ones.

A series is identified by metric, deployment, run and task. A scraper may deliver a sample more
than once, so every function here counts duplicate rows only once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.numbers import zero_if_null, sum_if
from tallyweir.functions.time import (
    MINUTE,
    ceil_time,
    floor_time,
    to_micros,
    period_index,
    shift_timestamp,
)
from tallyweir.operators.ordered import Ordering, explode_steps, with_lag
from tallyweir.operators.routing import TASK_KEYS, outcome_count_columns

SUCCESS_COUNTER = "success_counter"
ERROR_COUNTER = "error_counter"
RUNNING_JOBS = "num_running_jobs"
COUNTERS = (SUCCESS_COUNTER, ERROR_COUNTER)

LABEL_COLUMNS = ("deployment", "job_id", "task_id")
SERIES_KEYS = ("metric", *LABEL_COLUMNS)

SCRAPE_INTERVAL = timedelta(seconds=5)
# How long the latest sample of a series remains valid before it is considered stale.
LOOKBACK = timedelta(minutes=5)
# Minimum task lifetime, so that its counters can be scraped before it exits.
KEEP_ALIVE = timedelta(seconds=60)

_BY_TIME = Ordering(SERIES_KEYS, "sample_ts", 5 * MINUTE)
_SPAN_COLUMNS = ("first", "last", "weight", *COUNTERS)


def sample_counters(
    validated: DataFrame,
    interval: timedelta = SCRAPE_INTERVAL,
    keep_alive: timedelta = KEEP_ALIVE,
) -> DataFrame:
    """Sample each task's cumulative counters at every tick of its lifetime.

    Returns one row per task and ``sample_ts`` with a column for each counter. Ticks without
    records are forward-filled.
    """
    ticks = validated.groupBy(
        *TASK_KEYS, ceil_time("read_ts", interval).alias("tick")
    ).agg(*outcome_count_columns(), F.min("read_ts").alias("first_read_ts"))
    # The window sees at most one row per tick, regardless of how many records a task has.
    task_window = Window.partitionBy(*TASK_KEYS).orderBy("tick")
    ticks = ticks.withColumns(
        {name: F.sum(name).over(task_window) for name in COUNTERS}
        | {
            "born_ts": F.min("first_read_ts").over(task_window),
            "next_tick": F.lead("tick").over(task_window),
        }
    )
    final_tick = F.greatest(
        "tick", ceil_time(shift_timestamp("born_ts", keep_alive), interval)
    )
    fill_until = F.coalesce(shift_timestamp("next_tick", -interval), final_tick)
    samples = explode_steps(ticks, F.col("tick"), fill_until, interval)
    return samples.selectExpr(*TASK_KEYS, "step_ts AS sample_ts", *COUNTERS)


def compute_sample_deltas(
    ticks: DataFrame,
    interval: timedelta = SCRAPE_INTERVAL,
    keep_alive: timedelta = KEEP_ALIVE,
    labels: Sequence[str] = TASK_KEYS,
) -> DataFrame:
    """Convert task timeline changes into sample insertions and retractions, signed by ``weight``.

    Each tick forward-fills its counters to the end of the task's lifetime, followed by an end
    marker. It also retracts the previous tick's fill and marker, and refills that tick's counters
    only up to the current tick. Summed over a timeline, only the last tick's end marker remains.
    Spans that cancel out are dropped before being exploded into samples, and the result stays
    partitioned by ``labels``, which identify a task.
    """

    def make_span(
        start: Column, end: Column, column_prefix: str | None, sign: int
    ) -> Column:
        values = [
            F.col(column_prefix + counter) if column_prefix is not None else F.lit(None)
            for counter in COUNTERS
        ]
        fields = zip([start, end, sign * F.col("weight"), *values], _SPAN_COLUMNS)
        return F.struct(*[value.alias(name) for value, name in fields])

    span_structs = [
        make_span(
            F.col("previous_tick"), shift_timestamp("tick", -interval), "previous_", 1
        )
    ]
    for column_prefix, sign in (("", 1), ("previous_", -1)):
        tick = F.col(f"{column_prefix}tick")
        final_tick = F.greatest(
            tick, ceil_time(shift_timestamp("first_tick", keep_alive), interval)
        )
        marker_ts = F.when(tick.isNotNull(), shift_timestamp(final_tick, interval))
        span_structs += [
            make_span(tick, final_tick, column_prefix, sign),
            make_span(marker_ts, marker_ts, None, sign),
        ]
    spans = (
        ticks.repartition(*labels)
        .select(*labels, F.inline(F.array(*span_structs)))
        .where("first <= last")
        .groupBy(*labels, "first", "last", *COUNTERS)
        .agg(F.sum("weight").alias("weight"))
        .where("weight <> 0")
    )
    samples = explode_steps(spans, F.col("first"), F.col("last"), interval)
    return unpivot_counters(
        samples.selectExpr(*labels, "step_ts AS sample_ts", "weight", *COUNTERS)
    )


def unpivot_counters(task_samples: DataFrame) -> DataFrame:
    """Unpivot the counter columns of :func:`sample_counters` into one row per metric."""
    id_columns = task_samples.drop(*COUNTERS).columns
    # Unlike ``unpivot``, ``inline`` preserves the input partitioning in the query plan.
    metric_structs = [
        F.expr(f"('{name}' AS metric, {name} AS sample_value)") for name in COUNTERS
    ]
    unpivoted = task_samples.select(*id_columns, F.inline(F.array(*metric_structs)))
    return unpivoted.select("metric", *id_columns, "sample_value")


def with_counter_deltas(readings: DataFrame) -> DataFrame:
    """Add ``rise``, the increase since the previous counter reading, and an ``is_reset`` flag.

    A decrease means the counter was reset to zero, so its full value counts as the increase.
    Readings must be deduplicated and have non-null values.
    """
    return with_delta_from_previous(
        with_lag(readings, _BY_TIME, previous_value="sample_value")
    )


def with_delta_from_previous(readings: DataFrame) -> DataFrame:
    """Like :func:`with_counter_deltas`, for readings that already have ``previous_value``."""
    is_reset = F.expr("coalesce(sample_value < previous_value, false)")
    return readings.withColumn("is_reset", is_reset).withColumn(
        "rise", F.expr("sample_value - if(is_reset, 0, coalesce(previous_value, 0))")
    )


def compute_counter_increase(
    samples: DataFrame, period: timedelta = MINUTE
) -> DataFrame:
    """Return each counter's increase and reset count for every period that has a sample."""
    return (
        with_counter_deltas(_distinct_counter_readings(samples))
        .groupBy(*SERIES_KEYS, floor_time("sample_ts", period).alias("minute_start"))
        .agg(F.sum("rise").alias("increase"), F.count_if("is_reset").alias("resets"))
    )


def compute_rolling_error_ratio(samples: DataFrame) -> DataFrame:
    """Compute each deployment's ratio of failed records over the trailing 5 and 60 minutes."""
    minute_counts = (
        with_counter_deltas(_distinct_counter_readings(samples))
        .groupBy("deployment", period_index("sample_ts", MINUTE).alias("minute_no"))
        .agg(
            *[
                zero_if_null(sum_if(F.col("metric") == name, "rise")).alias(name)
                for name in COUNTERS
            ]
        )
    )
    # The window sees one row per deployment and minute, regardless of the number of samples.
    deployment_window = Window.partitionBy("deployment").orderBy("minute_no")
    rolling_sums = {
        f"{label}_{minutes}m": F.sum(counter).over(
            deployment_window.rangeBetween(1 - minutes, 0)
        )
        for minutes in (5, 60)
        for label, counter in (
            ("errors", ERROR_COUNTER),
            ("successes", SUCCESS_COUNTER),
        )
    }
    return minute_counts.withColumns(rolling_sums).selectExpr(
        "deployment",
        "timestamp_seconds(minute_no * 60) AS minute_start",
        "errors_5m",
        "successes_5m",
        "try_divide(errors_5m, errors_5m + successes_5m) AS ratio_5m",
        "try_divide(errors_60m, errors_60m + successes_60m) AS ratio_60m",
    )


def reconcile_counters(counters: DataFrame, samples: DataFrame) -> DataFrame:
    """Reconcile each task's actual ``counters`` against the totals of its scraped series."""
    scraped_totals = (
        with_counter_deltas(
            _distinct_counter_readings(samples).dropna(subset=list(TASK_KEYS))
        )
        .groupBy(*TASK_KEYS)
        .agg(
            sum_if(F.col("metric") == SUCCESS_COUNTER, "rise").alias("success_scraped"),
            sum_if(F.col("metric") == ERROR_COUNTER, "rise").alias("error_scraped"),
        )
    )
    match_status_expr = """
        CASE
            WHEN success_scraped IS NULL AND error_scraped IS NULL THEN 'unscraped'
            WHEN coalesce(success_scraped, 0) > success_records
                OR coalesce(error_scraped, 0) > error_records THEN 'over'
            WHEN coalesce(success_scraped, 0) = success_records
                AND coalesce(error_scraped, 0) = error_records THEN 'match'
            ELSE 'short'
        END"""
    return (
        counters.join(scraped_totals, list(TASK_KEYS), "full")
        .select(
            *TASK_KEYS,
            zero_if_null(SUCCESS_COUNTER).alias("success_records"),
            zero_if_null(ERROR_COUNTER).alias("error_records"),
            "success_scraped",
            "error_scraped",
        )
        .withColumn("verdict", F.expr(match_status_expr))
    )


def erring_series(samples: DataFrame) -> DataFrame:
    """Return the first error time, peak and last value of each error counter that exceeded zero."""
    return (
        samples.where(f"metric = '{ERROR_COUNTER}' AND sample_value IS NOT NULL")
        .groupBy(*LABEL_COLUMNS)
        .agg(
            F.expr("min(if(sample_value > 0, sample_ts, NULL)) AS first_error_ts"),
            F.max("sample_value").alias("peak_errors"),
            F.max_by("sample_value", "sample_ts").alias("last_errors"),
        )
        .where("peak_errors > 0")
    )


def downsample(
    samples: DataFrame, period: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Aggregate each series per period. ``ended`` is true if the last sample is an end marker."""
    return (
        samples.distinct()
        .groupBy(*SERIES_KEYS, floor_time("sample_ts", period).alias("period_start"))
        .agg(
            F.count("sample_value").alias("samples"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
            F.avg("sample_value").alias("mean_value"),
            F.expr(
                "max_by(sample_value, if(sample_value IS NULL, NULL, sample_ts)) AS last_value"
            ),
            F.expr("max_by(sample_value IS NULL, sample_ts) AS ended"),
        )
    )


def find_scrape_gaps(
    samples: DataFrame,
    interval: timedelta = SCRAPE_INTERVAL,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return gaps of at least 1.5 scrape intervals, excluding those that follow an end marker."""
    interval_micros = to_micros(interval)
    return (
        with_lag(
            samples.distinct(), _BY_TIME, gap_start="sample_ts", before="sample_value"
        )
        .withColumn(
            "distance", F.expr("unix_micros(sample_ts) - unix_micros(gap_start)")
        )
        .where(f"before IS NOT NULL AND 2 * distance >= {3 * interval_micros}")
        .selectExpr(
            *SERIES_KEYS,
            "gap_start",
            "sample_ts AS gap_end",
            f"(2 * distance + {interval_micros}) DIV {2 * interval_micros} - 1 AS missed",
            f"distance > {to_micros(lookback)} AS beyond_lookback",
        )
    )


def _distinct_counter_readings(samples: DataFrame) -> DataFrame:
    return samples.where(
        f"metric IN {COUNTERS} AND sample_value IS NOT NULL"
    ).distinct()
