"""Error dashboard panels, evaluated on a time grid.

At each step, a series takes the value of its latest sample, provided that sample is younger than
the lookback and is not a staleness marker. Each sample is therefore valid for a span of steps, and
the panels explode those spans instead of joining against the grid.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.numbers import sum_if
from tallyweir.functions.time import (
    ceil_time,
    floor_time,
    period_index,
    shift_timestamp,
)
from tallyweir.operators.ordered import explode_steps
from tallyweir.operators.series import (
    COUNTERS,
    ERROR_COUNTER,
    LABEL_COLUMNS,
    LOOKBACK,
    RUNNING_JOBS,
    SCRAPE_INTERVAL,
    SERIES_KEYS,
    SUCCESS_COUNTER,
)
from tallyweir.workspace import materialize

GAUGE_RANGE = timedelta(minutes=5)
RED_THRESHOLD = 1

# Maps each output column of the totals panel to the metric it sums.
TOTALS_PANEL_METRICS = {
    "error_total": ERROR_COUNTER,
    "success_total": SUCCESS_COUNTER,
    "running_jobs": RUNNING_JOBS,
}


@dataclass(frozen=True)
class TimeGrid:
    """Epoch-aligned timestamps at intervals of ``step``, from ``start`` to ``end`` inclusive.

    If ``start`` is unset, the grid begins at the first sample. If ``end`` is unset, it stops at the
    latest sample of any metric.
    """

    step: timedelta = SCRAPE_INTERVAL
    lookback: timedelta = LOOKBACK
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if min(self.step, self.lookback) <= timedelta(0):
            raise ValueError("step and lookback must be positive")


UNBOUNDED_GRID = TimeGrid()


def build_value_spans(
    samples: DataFrame, metrics: Sequence[str], grid: TimeGrid = UNBOUNDED_GRID
) -> DataFrame:
    """Return each value of ``metrics`` with its validity span, ``first_step`` to ``last_step``."""
    return build_series_spans(
        samples, SERIES_KEYS, F.col("metric").isin(*metrics), grid
    )


def build_series_spans(
    samples: DataFrame,
    series_keys: Sequence[str],
    predicate: Column,
    grid: TimeGrid = UNBOUNDED_GRID,
) -> DataFrame:
    """Like :func:`build_value_spans`, with custom ``series_keys`` and a filter ``predicate``."""
    end = F.lit(grid.end) if grid.end else samples.agg(F.max("sample_ts")).scalar()
    filtered = samples.where(predicate)
    if grid.start:
        filtered = filtered.where(F.col("sample_ts") > grid.start - grid.lookback)
    if grid.end:
        filtered = filtered.where(F.col("sample_ts") <= grid.end)

    # Only the latest sample between two steps affects the result. Keeping just that one removes
    # duplicates and limits even the densest series to one row per step before the sort.
    latest = filtered.groupBy(
        *series_keys, ceil_time("sample_ts", grid.step).alias("first_step")
    ).agg(
        F.max("sample_ts").alias("newest_ts"),
        F.max_by("sample_value", "sample_ts").alias("value"),
    )
    next_step = F.lead("first_step").over(
        Window.partitionBy(*series_keys).orderBy("first_step")
    )
    expiry = ceil_time(shift_timestamp("newest_ts", grid.lookback), grid.step)
    last_step = F.least(
        shift_timestamp(F.least("next_step", expiry), -grid.step),
        floor_time(end, grid.step),
    )
    first_step = F.col("first_step")
    if grid.start:
        first_step = F.greatest(first_step, ceil_time(F.lit(grid.start), grid.step))
    return (
        latest.withColumn("next_step", next_step)
        .where("value IS NOT NULL")
        .select(
            *series_keys,
            "value",
            first_step.alias("first_step"),
            last_step.alias("last_step"),
        )
    )


def build_error_points(spans: DataFrame, grid: TimeGrid = UNBOUNDED_GRID) -> DataFrame:
    """Build the per-series panel: each error counter's value, as ``errors``, at every step."""
    error_spans = spans.where(F.col("metric") == ERROR_COUNTER)
    return explode_spans(error_spans, grid).selectExpr(
        *LABEL_COLUMNS, "step_ts", "value AS errors"
    )


def filter_positive_errors(points: DataFrame) -> DataFrame:
    """Keep the points with at least one error. Values remain counts, not boolean flags."""
    return points.where("errors > 0")


def build_totals_panel(spans: DataFrame, grid: TimeGrid = UNBOUNDED_GRID) -> DataFrame:
    """Sum the active series at every step. Totals are cumulative and drop when a series ends."""
    return _totals(explode_spans(spans, grid))


def compute_totals_at(
    samples: DataFrame, timestamps: Sequence[datetime], lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Evaluate the totals panel at a few ``timestamps``, which need not be aligned to a grid."""
    in_range = F.col("sample_ts").between(min(timestamps) - lookback, max(timestamps))
    latest = (
        samples.where(in_range & F.col("metric").isin(*TOTALS_PANEL_METRICS.values()))
        .withColumn("step_ts", F.explode(F.lit(sorted(set(timestamps)))))
        .where(
            F.expr("sample_ts <= step_ts")
            & (shift_timestamp("sample_ts", lookback) > F.col("step_ts"))
        )
        .groupBy(*SERIES_KEYS, "step_ts")
        .agg(F.max_by("sample_value", "sample_ts").alias("value"))
    )
    return _totals(latest.where("value IS NOT NULL"))


def sum_metric_series(
    samples: DataFrame, metric: str, grid: TimeGrid = UNBOUNDED_GRID
) -> DataFrame:
    """Return the ``total`` of one metric's active series at every step, as in the totals panel."""
    points = explode_spans(build_value_spans(samples, [metric], grid), grid)
    return points.groupBy("step_ts").agg(F.sum("value").alias("total"))


def threshold_level(errors: Column, threshold: int = RED_THRESHOLD) -> Column:
    return F.when(errors >= threshold, "red").otherwise("green")


def compute_gauge_readings(
    spans: DataFrame,
    grid: TimeGrid = UNBOUNDED_GRID,
    range_length: timedelta = GAUGE_RANGE,
) -> DataFrame:
    """Return the latest positive error count in each time range of ``range_length``.

    Ranges without errors produce no row. Each span is exploded to one row per range it overlaps,
    holding its last step in that range.
    """
    error_spans = spans.where(
        f"metric = '{ERROR_COUNTER}' AND value > 0 AND first_step <= last_step"
    )
    ranges = explode_steps(
        error_spans,
        ceil_time("first_step", range_length),
        ceil_time("last_step", range_length),
        range_length,
    )
    latest_reading = F.max(
        F.struct("step_ts", "job_id", "task_id", "deployment", "errors")
    )
    return (
        ranges.withColumnsRenamed({"step_ts": "range_end", "value": "errors"})
        .withColumn("step_ts", F.least("last_step", floor_time("range_end", grid.step)))
        .where(F.col("step_ts") > shift_timestamp("range_end", -range_length))
        .groupBy("range_end")
        .agg(latest_reading.alias("reading"))
        .select(
            "range_end",
            *[f"reading.{name}" for name in ("step_ts", *LABEL_COLUMNS, "errors")],
        )
        .withColumn("level", threshold_level(F.col("errors")))
    )


def find_alert_episodes(
    points: DataFrame, grid: TimeGrid = UNBOUNDED_GRID
) -> DataFrame:
    """Group the consecutive steps at which a deployment had errors into alert episodes."""
    errors_per_run = materialize(
        filter_positive_errors(points)
        .groupBy("deployment", "step_ts", "job_id")
        .agg(F.expr("sum(errors) n")),
        "red-runs",
    )
    # Gaps and islands: the step index minus the row number is constant across consecutive steps.
    row_number = F.row_number().over(
        Window.partitionBy("deployment").orderBy("step_ts")
    )
    episode_steps = (
        errors_per_run.groupBy("deployment", "step_ts")
        .agg(F.sum("n").alias("errors"))
        .withColumn("episode", period_index("step_ts", grid.step) - row_number)
    )
    return (
        errors_per_run.join(episode_steps, ["deployment", "step_ts"])
        .groupBy("deployment", "episode")
        .agg(
            F.min("step_ts").alias("first_step_ts"),
            F.max("step_ts").alias("last_step_ts"),
            F.max("errors").alias("peak_errors"),
            F.count_distinct("job_id").alias("runs"),
        )
        .drop("episode")
    )


def build_live_task_panel(task_samples: DataFrame) -> DataFrame:
    """Build the totals panel from grid-aligned samples that have one row per task and step."""
    per_run = task_samples.groupBy(F.col("sample_ts").alias("step_ts"), "job_id").agg(
        F.sum(SUCCESS_COUNTER).alias("success_total"),
        F.sum(ERROR_COUNTER).alias("error_total"),
        F.expr(f"count_if({ERROR_COUNTER} > 0) AS erring_tasks"),
    )
    return (
        per_run.groupBy("step_ts")
        .agg(
            F.sum("success_total").alias("success_total"),
            F.sum("error_total").alias("error_total"),
            F.count("*").alias("running_jobs"),
            F.sum("erring_tasks").alias("erring_tasks"),
        )
        .withColumn("level", threshold_level(F.col("erring_tasks")))
    )


def build_deployment_panel(
    samples: DataFrame, audit_log: DataFrame, grid: TimeGrid = UNBOUNDED_GRID
) -> DataFrame:
    """Return totals per deployment and step, with audit entry counts since the previous step."""
    metric = F.col("metric")
    totals = (
        explode_spans(build_value_spans(samples, COUNTERS, grid), grid)
        .groupBy("deployment", "step_ts")
        .agg(
            sum_if(metric == SUCCESS_COUNTER, "value").alias("success_total"),
            sum_if(metric == ERROR_COUNTER, "value").alias("error_total"),
            F.expr(
                f"count_if(metric = '{ERROR_COUNTER}' AND value > 0) AS erring_series"
            ),
        )
    )
    audit_counts = audit_log.groupBy(
        F.col("deployment").alias("logged_in"),
        ceil_time("logged_ts", grid.step).alias("logged_by"),
    ).agg(
        F.expr("count_if(level = 'INFO') AS good"),
        F.expr("count_if(level = 'ERROR') AS bad"),
    )
    join_condition = F.expr("deployment <=> logged_in AND step_ts = logged_by")
    return totals.join(audit_counts, join_condition, "left").selectExpr(
        *totals.columns,
        "coalesce(good, 0) AS info_entries",
        "coalesce(bad, 0) AS error_entries",
    )


def explode_spans(spans: DataFrame, grid: TimeGrid) -> DataFrame:
    """Explode each span into one row per step."""
    return explode_steps(spans, F.col("first_step"), F.col("last_step"), grid.step)


def _totals(points: DataFrame) -> DataFrame:
    metric = F.col("metric")
    return points.groupBy("step_ts").agg(
        *[
            sum_if(metric == name, "value").alias(column)
            for column, name in TOTALS_PANEL_METRICS.items()
        ],
        F.expr(f"count_if(metric = '{ERROR_COUNTER}' AND value > 0) AS erring_series"),
    )
