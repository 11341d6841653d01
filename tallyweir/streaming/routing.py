"""Streaming jobs that route records and count their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.time import MINUTE, ceil_time, floor_time, micros_to_datetime
from tallyweir.operators import dashboard, routing, series
from tallyweir.sinks.deltas import PartialAggregates, RetractableRows
from tallyweir.sinks.lines import FOLDER, append_lines, packed_lines, read_lines
from tallyweir.sinks.parquet import read_if_exists
from tallyweir.sinks.staging import StagedFiles
from tallyweir.sinks.table import Load
from tallyweir.sources.increments import get_time_span
from tallyweir.sources.tables import METRIC_SAMPLES
from tallyweir.streaming.runner import (
    OUTCOMES,
    StreamSettings,
    for_each_batch,
    run_file_sink,
)
from tallyweir.streaming.timelines import timeline_changes

_TASK_KEYS_SCHEMA = "job_id string, task_id bigint"
_COUNTERS_SCHEMA = "success_counter bigint, error_counter bigint"


def route_stream(
    records: DataFrame,
    output: str,
    settings: StreamSettings,
    policy: routing.RoutingPolicy = routing.DEFAULT_POLICY,
) -> StreamingQuery:
    """Write each record's line to its route's hourly partition, exactly once.

    Spark records a batch's files in the sink's metadata log on commit, and ``read_lines`` uses
    that log, so uncommitted files from a failed batch are never read. Each batch's counters are
    reported in the query progress as the observed metric ``outcomes``.
    """
    routed = routing.route_records(records, policy).observe(
        OUTCOMES, *routing.outcome_count_columns()
    )
    writer = packed_lines(routed).writeStream.format("text").partitionBy(*FOLDER)
    return run_file_sink(records.sparkSession, writer, output, settings)


class MonitoredRouting:
    """Writes routed ``lines``, an ``audit`` trail and counter ``samples`` from a single stream.

    The samples match what a metrics scraper would have collected, so any dashboard query can read
    them. Records may arrive out of order: each task's counts are keyed state, and a batch revises
    only the samples it affects. The policy is applied once for the lines and once for the counts,
    so it must be deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        policy: routing.RoutingPolicy = routing.DEFAULT_POLICY,
    ):
        self.spark = spark
        self.output = output
        self.policy = policy
        self.samples = RetractableRows(
            spark, f"{output}/samples", METRIC_SAMPLES.schema
        )

    def run(
        self, records: DataFrame, submissions: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Run the stream. ``submissions`` is a static run-to-deployment lookup and may omit runs."""
        deployments = submissions.select("job_id", "deployment")
        validated = routing.validate_records(records, self.policy)
        counts = validated.withColumns(
            {
                "tick": ceil_time("read_ts", series.SCRAPE_INTERVAL),
                series.SUCCESS_COUNTER: F.col("route") == routing.DATA_ROUTE,
                series.ERROR_COUNTER: F.col("route") == routing.ERROR_ROUTE,
            }
        )
        tick_changes = timeline_changes(
            counts, routing.TASK_KEYS, "tick", series.COUNTERS, cumulative=True
        )

        def process_batch(batch: DataFrame, load: Load) -> None:
            routed = routing.with_output_lines(batch.where("tick IS NULL"), self.policy)
            self._write_files(routed, deployments, load)
            changes = batch.where("tick IS NOT NULL").join(
                deployments, "job_id", "left"
            )
            self.samples.add(
                series.compute_sample_deltas(changes, labels=series.LABEL_COLUMNS), load
            )

        combined = validated.unionByName(tick_changes, allowMissingColumns=True)
        return for_each_batch(combined, self.output, settings, process_batch)

    def lines(self) -> DataFrame:
        return read_lines(self.spark, f"{self.output}/lines")

    def audit(self) -> DataFrame:
        schema = f"{routing.AUDIT_SCHEMA}, deployment string"
        return read_if_exists(self.spark, f"{self.output}/audit", schema)

    def panel(self) -> DataFrame:
        """Return each deployment's totals and log entries per step, from the stored output."""
        parts = self.samples.parts.read()
        # Summing the weights finds the timestamps that still have samples, without merging rows.
        sample_counts = parts.groupBy("sample_ts").agg(F.sum("weight").alias("samples"))
        span = get_time_span(sample_counts.where("samples > 0"), "sample_ts")
        grid = dashboard.TimeGrid(end=micros_to_datetime(span.last) if span else None)
        # Repartition by series so that merging the parts and per-series processing share a shuffle.
        samples = self.samples.combine(parts.repartition(*series.SERIES_KEYS)).drop(
            "weight"
        )
        return dashboard.build_deployment_panel(samples, self.audit(), grid)

    def _write_files(
        self, routed: DataFrame, deployments: DataFrame, load: Load
    ) -> None:
        files = StagedFiles(self.spark, self.output, f"{load.writer}-{load.position}")
        if files.is_committed():
            files.finish()
            return
        append_lines(routed, f"{files.folder}/lines")
        audit_entries = routing.build_audit_trail(routed).join(
            deployments, "job_id", "left"
        )
        audit_entries.write.parquet(f"{files.folder}/audit")
        files.commit()


class OutcomeCounters:
    """Incrementally maintains the success and error counters for each run and task."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        policy: routing.RoutingPolicy = routing.DEFAULT_POLICY,
    ):
        self.output, self.policy = output, policy
        self.results = PartialAggregates(
            spark, output, _TASK_KEYS_SCHEMA, _COUNTERS_SCHEMA
        )

    def run(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        def process_batch(outcomes: DataFrame, load: Load) -> None:
            self.results.add(routing.count_outcomes(outcomes), load)

        outcomes = routing.validate_records(records, self.policy).select(
            *routing.TASK_KEYS, "route"
        )
        return for_each_batch(outcomes, self.output, settings, process_batch)


class ErrorsByRelease:
    """Counts valid and invalid records per minute, deployment and release."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        policy: routing.RoutingPolicy = routing.DEFAULT_POLICY,
    ):
        self.output, self.policy = output, policy
        self.results = PartialAggregates(
            spark,
            output,
            "minute_start timestamp, deployment string, jar_version string",
            "successes bigint, errors bigint",
        )

    def run(
        self, records: DataFrame, submissions: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Aggregate per run before joining ``submissions``, so a large run cannot skew the join.

        ``submissions`` is a static table; runs missing from it get null labels.
        """

        def process_batch(outcomes: DataFrame, load: Load) -> None:
            minute = floor_time("read_ts", MINUTE).alias("minute_start")
            run_counts = routing.count_outcomes(
                outcomes, [minute, "job_id"]
            ).withColumnsRenamed(
                {"success_counter": "successes", "error_counter": "errors"}
            )
            self.results.add(run_counts.join(submissions, "job_id", "left"), load)

        validated = routing.validate_records(records, self.policy)
        outcomes = validated.select("read_ts", "job_id", "route")
        return for_each_batch(outcomes, self.output, settings, process_batch)

    def shares(self) -> DataFrame:
        """Return the stored counts with the error rate as ``error_share``."""
        return self.results.read().selectExpr(
            "*", "errors / (successes + errors) AS error_share"
        )
