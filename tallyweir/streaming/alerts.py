"""Streaming alerts for error counter increases, stalled partitions and delayed run starts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.time import (
    MILLISECOND,
    SECOND,
    elapsed_units,
    format_interval,
    shift_timestamp,
)
from tallyweir.operators.runs import RUNNING
from tallyweir.operators.series import (
    ERROR_COUNTER,
    LABEL_COLUMNS,
    with_delta_from_previous,
)
from tallyweir.sinks.deltas import PartialAggregates, RetractableRows, add_part
from tallyweir.sinks.table import Load, Table
from tallyweir.sources.increments import TimeSpan
from tallyweir.streaming.runner import StreamSettings, for_each_batch, for_each_period
from tallyweir.streaming.timelines import timeline_changes

_LABELS_SCHEMA = "deployment string, job_id string, task_id bigint"


class ErrorAlerts:
    """Emit an alert for each sample where an error counter increased, regardless of arrival order.

    Each series' samples are held in keyed state. A late sample is inserted in timestamp order,
    which also corrects the alert for the next sample.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.results = RetractableRows(
            spark,
            f"{output}/alerts",
            f"{_LABELS_SCHEMA}, sample_ts timestamp, errors bigint, new_errors bigint, "
            "after_reset boolean",
        )

    def run(self, samples: DataFrame, settings: StreamSettings) -> StreamingQuery:
        errors = samples.where(
            f"metric = '{ERROR_COUNTER}' AND sample_value IS NOT NULL"
        )
        changes = timeline_changes(
            errors, LABEL_COLUMNS, "sample_ts", ["sample_value"], cumulative=False
        )
        deltas = with_delta_from_previous(
            changes.withColumnRenamed("previous_sample_value", "previous_value")
        )
        alerts = deltas.where("rise > 0").withColumnsRenamed(
            {"sample_value": "errors", "rise": "new_errors", "is_reset": "after_reset"}
        )
        return for_each_batch(alerts, self.output, settings, self.results.add)


class StalledPartitions:
    """Detect periods when a partition delivered no messages for longer than ``stall_threshold``.

    State consists of each partition's session windows, so it grows by one row per stall and needs
    no watermark. An ongoing stall is reported with a null ``resumed_ts``, which is filled in when
    the partition resumes. The latest arrival across all partitions is used as the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stall_threshold: timedelta = timedelta(minutes=30),
    ):
        self.output = output
        self.patience = stall_threshold
        self.results = Table(
            spark,
            output,
            "partition_no bigint, silent_from timestamp, resumed_ts timestamp, silent_s bigint",
        )

    def run(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        session_window = F.session_window("arrived_ts", format_interval(self.patience))
        sessions = (
            messages.groupBy("partition_no", session_window)
            .agg(
                F.min("arrived_ts").alias("first_ts"),
                F.max("arrived_ts").alias("silent_from"),
            )
            .drop("session_window")
        )
        return for_each_batch(sessions, self.output, settings, self._report, "complete")

    def _report(self, sessions: DataFrame, load: Load) -> None:
        stall_end = F.coalesce(
            "resumed_ts", sessions.agg(F.max("silent_from")).scalar()
        )
        partition_window = Window.partitionBy("partition_no").orderBy("first_ts")
        alerts = (
            sessions.withColumn("resumed_ts", F.lead("first_ts").over(partition_window))
            .where(stall_end > shift_timestamp("silent_from", self.patience))
            .withColumn("silent_s", elapsed_units("silent_from", stall_end, SECOND))
        )
        self.results.replace(alerts, load=load)
        self.results.drop_superseded()


class RunStartDelays:
    """Compute each submission's start delay, flagging it ``overdue`` if not started in ``limit``.

    Either stream may lag the other by any amount. A submission is marked overdue until a matching
    status arrives, at which point its row is updated.
    """

    def __init__(
        self, spark: SparkSession, output: str, limit: timedelta = timedelta(minutes=2)
    ):
        self.output, self.limit = output, limit
        self.results = RetractableRows(
            spark,
            f"{output}/delays",
            "job_id string, deployment string, created_ts timestamp, running_ts timestamp, "
            "delay_ms bigint, overdue boolean",
        )
        self._running = Table(
            spark, f"{output}/running", "job_id string, changed_ts timestamp"
        )

    def run(
        self, submissions: DataFrame, statuses: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        submitted = submissions.select("job_id", "deployment", "created_ts")
        running = statuses.where(f"job_status.state = '{RUNNING}'").select(
            "job_id", "changed_ts"
        )
        run_events = submitted.unionByName(running, allowMissingColumns=True)
        event_ts = F.coalesce("created_ts", "changed_ts")
        return for_each_period(run_events, self.output, settings, self._add, event_ts)

    def _add(self, batch_df: DataFrame, load: Load, span: TimeSpan) -> None:
        """Recompute delays for the batch's runs. Only rows near its time range can change."""
        job_ids = batch_df.select("job_id").distinct()
        existing = self.results.read().where(
            span.widened(self.limit).covers("created_ts")
        )
        existing = existing.join(job_ids, "job_id", "left_semi")
        new_running = batch_df.where("changed_ts IS NOT NULL").select(
            "job_id", "changed_ts"
        )
        in_range = span.widened(self.limit, self.limit).covers("changed_ts")
        running = self._running.read().where(in_range).union(new_running)

        columns = ["job_id", "deployment", "created_ts"]
        submitted = (
            batch_df.where("created_ts IS NOT NULL")
            .select(columns)
            .union(existing.select(columns))
        )
        within_limit = F.col("changed_ts").between(
            F.col("created_ts"), shift_timestamp("created_ts", self.limit)
        )
        # Each run has one submission, so the join never fans out and Spark can split skewed
        # partitions.
        delays = (
            submitted.join(running, "job_id")
            .where(within_limit)
            .unionByName(submitted, allowMissingColumns=True)
            .groupBy(columns)
            .agg(F.min("changed_ts").alias("running_ts"))
            .withColumn(
                "delay_ms", elapsed_units("created_ts", "running_ts", MILLISECOND)
            )
            .withColumn("overdue", F.col("running_ts").isNull())
        )
        self.results.revise(existing, delays, load)
        add_part(self._running, new_running, load)
