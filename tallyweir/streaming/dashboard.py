"""A materialized dashboard that is refreshed incrementally as samples arrive, including late ones."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.time import ceil_time, micros_to_datetime, shift_timestamp
from tallyweir.jobs.dashboard import DashboardPanels
from tallyweir.operators import dashboard
from tallyweir.operators.ordered import explode_steps
from tallyweir.sinks.deltas import PartialAggregates, RetractableRows, add_part
from tallyweir.sinks.table import Load, Table
from tallyweir.sources.increments import get_time_span
from tallyweir.sources.tables import METRIC_SAMPLES
from tallyweir.streaming.runner import StreamSettings, for_each_batch
from tallyweir.workspace import staged

_PANEL_COLUMNS = [*dashboard.TOTALS_PANEL_METRICS, "erring_series"]
_POINT_SCHEMA = (
    "deployment string, job_id string, task_id bigint, step_ts timestamp, errors bigint"
)


class LiveDashboard:
    """Maintains the three dashboard panels in ``output``, over all samples received so far.

    A refresh recomputes only the gauge ranges affected by the new samples. The totals panel is
    stored as a changelog, so it also records what each refresh changed. The samples are committed
    last, so an interrupted refresh can be retried with the same load.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grid: dashboard.TimeGrid = dashboard.UNBOUNDED_GRID,
    ):
        if grid.start or grid.end:
            raise ValueError("A live dashboard covers all of its samples")
        self.output, self.grid = output, grid
        self._samples = Table(spark, f"{output}/samples", METRIC_SAMPLES.schema)
        self._newest = PartialAggregates(
            spark,
            f"{output}/newest",
            "metric string",
            "sample_ts timestamp",
            sample_ts=F.max,
        )
        self._totals = Table(
            spark,
            f"{output}/totals",
            "refresh_no int, step_ts timestamp, change string, "
            + ", ".join(f"{column} bigint" for column in _PANEL_COLUMNS),
        )
        self._series = RetractableRows(spark, f"{output}/series", _POINT_SCHEMA)
        self._gauge = RetractableRows(
            spark,
            f"{output}/gauge",
            f"range_end timestamp, {_POINT_SCHEMA}, level string",
        )

    def run(
        self,
        samples: DataFrame,
        settings: StreamSettings,
        after_refresh: Callable[["LiveDashboard"], None] = lambda _: None,
    ) -> StreamingQuery:
        """Refresh on every micro-batch. A live query triggers every 5 seconds by default."""

        def process_batch(new_samples: DataFrame, load: Load) -> None:
            self.refresh(new_samples, replace(load, position=load.position + 1))
            after_refresh(self)

        return for_each_batch(samples, self.output, settings, process_batch)

    def refresh(self, new_samples: DataFrame, load: Load) -> None:
        """Ingest new samples, using the load's position as the ``refresh_no`` of the changes."""
        new_span = get_time_span(new_samples, "sample_ts")
        if new_span is None:
            return
        stored_span = get_time_span(self._newest.read(), "sample_ts")
        timestamps = new_samples.select("sample_ts")
        end = new_span.last
        if stored_span:
            end = max(end, stored_span.last)
            if end > stored_span.last:
                # Extending the grid makes the previously latest samples visible at more steps.
                timestamps = timestamps.union(
                    self._newest.read().agg(F.max("sample_ts"))
                )
        ranges = self._reached(timestamps.distinct()).select("range_end").distinct()
        with staged(ranges, "ranges") as stale_ranges:
            self._evaluate(new_samples, stale_ranges, micros_to_datetime(end), load)
        self._newest.add(new_samples, load)
        add_part(self._samples, new_samples, load)

    def changes(self) -> DataFrame:
        """Return each step that a refresh 'added', 'changed' or 'removed', with its new values."""
        return self._totals.read()

    def panels(self, time_range: timedelta | None = None) -> DashboardPanels:
        """Return the current panels, optionally limited to ``time_range`` before the latest sample."""
        span = get_time_span(self._newest.read(), "sample_ts") if time_range else None
        is_recent = (
            F.col("step_ts") > micros_to_datetime(span.last) - time_range
            if span
            else F.lit(True)
        )
        return DashboardPanels(
            self._current_totals().where(is_recent),
            self._series.read().where(is_recent),
            self._gauge.read().where(is_recent),
        )

    def _evaluate(
        self, new_samples: DataFrame, stale_ranges: DataFrame, end: datetime, load: Load
    ) -> None:
        period = get_time_span(stale_ranges, "range_end").widened(
            dashboard.GAUGE_RANGE + self.grid.lookback
        )
        grid = replace(self.grid, end=end)

        def filter_to_stale(df: DataFrame) -> DataFrame:
            in_range = _gauge_range_end("step_ts") == stale_ranges["range_end"]
            return df.where(period.covers("step_ts")).join(
                stale_ranges, in_range, "left_semi"
            )

        stored = self._reached(self._samples.read().where(period.covers("sample_ts")))
        samples = (
            stored.join(stale_ranges, "range_end", "left_semi")
            .select(new_samples.columns)
            .union(new_samples)
        )
        spans = dashboard.build_value_spans(
            samples, list(dashboard.TOTALS_PANEL_METRICS.values()), grid
        )
        with staged(spans, "spans") as spans:
            totals = filter_to_stale(dashboard.build_totals_panel(spans, grid))
            changes = _diff_panels(filter_to_stale(self._current_totals()), totals)
            add_part(
                self._totals,
                changes.withColumn("refresh_no", F.lit(load.position)),
                load,
            )
            points = filter_to_stale(dashboard.build_error_points(spans, grid))
            self._series.revise(filter_to_stale(self._series.read()), points, load)
            readings = dashboard.compute_gauge_readings(spans, grid).join(
                stale_ranges, "range_end", "left_semi"
            )
            old_readings = self._gauge.read().join(
                stale_ranges, "range_end", "left_semi"
            )
            self._gauge.revise(old_readings, readings, load)

    def _reached(self, samples: DataFrame) -> DataFrame:
        """Explode each sample into one row per gauge range it can affect, keyed by ``range_end``."""
        last_end = _gauge_range_end(shift_timestamp("sample_ts", self.grid.lookback))
        ranges = explode_steps(
            samples, _gauge_range_end("sample_ts"), last_end, dashboard.GAUGE_RANGE
        )
        return ranges.withColumnRenamed("step_ts", "range_end")

    def _current_totals(self) -> DataFrame:
        latest = F.max_by(F.struct("change", *_PANEL_COLUMNS), "refresh_no").alias(
            "newest"
        )
        steps = (
            self._totals.read()
            .groupBy("step_ts")
            .agg(latest)
            .select("step_ts", "newest.*")
        )
        return steps.where("change <> 'removed'").drop("change")


def _gauge_range_end(ts: Column | str) -> Column:
    return ceil_time(ts, dashboard.GAUGE_RANGE)


def _diff_panels(before: DataFrame, after: DataFrame) -> DataFrame:
    old_df, new_df = (
        panel.select("step_ts", F.struct(*_PANEL_COLUMNS).alias(name))
        for name, panel in (("old", before), ("new", after))
    )
    return (
        old_df.join(new_df, "step_ts", "full")
        .where("NOT old <=> new")
        .selectExpr(
            "step_ts",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END "
            "AS change",
            "new.*",
        )
    )
