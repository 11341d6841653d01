"""Streaming jobs that decode messages and publish each user's total per window.

Each batch adds its partial sums to the stored totals, so every event is counted however late it
arrives. Time only determines when a window is published; later events are published as corrections.
"""

from abc import ABC, abstractmethod
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.filesystem import FileSystem
from tallyweir.functions.time import floor_time, to_micros
from tallyweir.jobs.replay import CorrectableTotals, decode_for_totals
from tallyweir.operators import envelopes
from tallyweir.operators.decode import (
    DEFAULT_FIELDS,
    MESSAGE_ID_COLUMNS,
    OK,
    EventFields,
    decode_messages,
)
from tallyweir.operators.series import ERROR_COUNTER, SUCCESS_COUNTER
from tallyweir.operators.totals import WINDOW, compute_window_totals
from tallyweir.sinks.deltas import PartialAggregates, add_part
from tallyweir.sinks.http import RECEIPT_SCHEMA, Endpoint, deliver_totals
from tallyweir.sinks.table import Load, Table
from tallyweir.sources.increments import TimeSpan, time_span_aggregates
from tallyweir.streaming import publishing
from tallyweir.streaming.consumer_group import ConsumerGroup
from tallyweir.streaming.runner import (
    OUTCOMES,
    RunMode,
    StreamSettings,
    for_each_batch_with_metrics,
    run_file_sink,
)

COUNTER_TOPIC = "counters"
# Approximate bytes of Parquet that one core can decode, aggregate and write per second.
_BYTES_PER_CORE_SECOND = 500_000


def estimate_bytes_per_window(spark: SparkSession, window: timedelta = WINDOW) -> int:
    """Estimate the batch size in bytes that the cluster can process in one window's duration."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, int(cores * window.total_seconds() * _BYTES_PER_CORE_SECOND))


class _BaseTotalsJob(ABC):
    """Base class for the topic and bridge totals jobs.

    Each ``deployment`` has its own totals and checkpoint; all deployments publish to ``output``.
    """

    def __init__(
        self,
        output: str,
        partial_sums: PartialAggregates,
        window: timedelta,
        deployment: int,
    ):
        self.spark = partial_sums.parts.spark
        self.output = output
        self.window = window
        self._sums = partial_sums
        self._deployment = deployment
        self.publisher = publishing.Publisher(partial_sums, output, window, deployment)

    def deliver(
        self, endpoint: Endpoint | None, settings: StreamSettings
    ) -> StreamingQuery:
        """Post published totals to ``endpoint`` and store the delivery receipts.

        This runs as a separate query so that a slow endpoint never blocks aggregation.
        """
        published_path = f"{self.output}/published"
        FileSystem(self.spark, published_path).make_folder(published_path)
        totals_df = self.spark.readStream.schema(publishing.PUBLISHED_SCHEMA).parquet(
            published_path
        )
        writer = deliver_totals(totals_df, endpoint).writeStream.format("parquet")
        settings = replace(settings.for_stage("deliver"), name=None)
        return run_file_sink(self.spark, writer, f"{self.output}/receipts", settings)

    def published(self) -> DataFrame:
        """Return the totals and corrections published by all deployments."""
        return publishing.read_publications(self.spark, self.output)

    def receipts(self) -> DataFrame:
        return self.spark.read.schema(RECEIPT_SCHEMA).parquet(f"{self.output}/receipts")

    @abstractmethod
    def _add(self, df: DataFrame, load: Load, span: TimeSpan) -> None:
        """Aggregate a batch's events, which arrived within ``span``, and store rejected records."""

    def _run(self, df: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Aggregate rows by ``arrived_ts``; rows with a null ``reason`` only advance the watermark.

        A live query publishes after every batch. Other run modes publish once, at the end, so an
        out-of-order backlog produces no corrections.
        """
        self.publisher.resume()
        watermark = publishing.EARLIEST

        def process_batch(
            batch_df: DataFrame, load: Load, first: int, last: int, counted: int
        ) -> None:
            nonlocal watermark
            watermark = max(watermark, last - to_micros(settings.delay))
            if counted:
                with self.publisher.adding(first):
                    self._add(
                        batch_df.where("reason IS NOT NULL"),
                        load,
                        TimeSpan(first, last),
                    )
            if settings.mode is RunMode.LIVE:
                self.publisher.publish(watermark)

        df = df.observe(
            OUTCOMES,
            F.count_if(F.col("reason") == OK).alias(SUCCESS_COUNTER),
            F.count_if(F.col("reason") != OK).alias(ERROR_COUNTER),
        )
        stage_settings = settings.for_stage(f"totals-{self._deployment}")
        batch_metrics = {
            **time_span_aggregates("arrived_ts"),
            "counted": F.count("reason"),
        }
        query = for_each_batch_with_metrics(
            df,
            self._sums.parts.path,
            stage_settings,
            process_batch,
            batch_metrics,
            split_by="reason",
        )
        if settings.mode is not RunMode.LIVE:
            self.publisher.publish(
                publishing.LATEST if settings.mode is RunMode.DRAIN else watermark
            )
        return query


class TotalsJob(_BaseTotalsJob):
    """Aggregate the topic's messages. ``store`` also holds quarantined messages for replay.

    If a consumer ``group`` is given, the job reads from that group's starting position and commits
    offsets after each batch is aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = WINDOW,
        fields: EventFields = DEFAULT_FIELDS,
        deployment: int = 1,
        group: str | None = None,
    ):
        deployment_dir = f"{output}/deployments/{deployment}"
        self.store = CorrectableTotals(spark, deployment_dir, window, fields)
        self.group = (
            ConsumerGroup(spark, f"{deployment_dir}/groups/{group}", group)
            if group
            else None
        )
        super().__init__(output, self.store.totals, window, deployment)

    def run(
        self, messages: DataFrame, settings: StreamSettings, wall_clock: bool = False
    ) -> StreamingQuery:
        """Aggregate ``messages`` by ``arrived_ts`` and publish closed windows.

        With ``wall_clock``, processing time replaces arrival time. No data is late in this mode,
        and a live query publishes each window when it ends, even if the topic is idle. All rows in
        a batch share one processing time, so limit the source to :func:`estimate_bytes_per_window`
        per batch to spread a backlog over the windows in which it is processed.
        """
        if self.group:
            message_position = F.struct(*MESSAGE_ID_COLUMNS, "arrived_ts")
            messages = self.group.unread(messages).withColumn("place", message_position)
        decoded_df = decode_for_totals(messages, self.store.fields)
        if wall_clock:
            # Heartbeat rows trigger a micro-batch even when no messages arrive.
            rate_source = self.spark.readStream.format("rate-micro-batch")
            heartbeat_df = rate_source.options(rowsPerBatch=1, numPartitions=1).load()
            heartbeat_df = heartbeat_df.selectExpr("timestamp AS arrived_ts")
            decoded_df = decoded_df.unionByName(heartbeat_df, allowMissingColumns=True)
            decoded_df = decoded_df.withColumn("arrived_ts", F.current_timestamp())
            settings = replace(settings, delay=timedelta(0))
        return self._run(decoded_df, settings)

    def totals(self) -> DataFrame:
        """Return this deployment's totals, including open windows."""
        return self._sums.read().select("window_start", "user_name", "total", "events")

    def skipped(self) -> DataFrame:
        """Return the quarantined messages with their raw bytes and rejection ``reason``."""
        return self.store.quarantine.read()

    def _add(self, df: DataFrame, load: Load, span: TimeSpan) -> None:
        self.store.add(df, load)
        if self.group:
            self.group.commit(df.select("place.*", "counter"), load)


class BridgeTotalsJob(_BaseTotalsJob):
    """Aggregate envelopes posted to the bridge, counting the distinct ``requests`` per total."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = WINDOW,
        fields: EventFields = DEFAULT_FIELDS,
        deployment: int = 1,
    ):
        deployment_dir = f"{output}/deployments/{deployment}"
        self.fields = fields
        partial_sums = PartialAggregates(
            spark,
            f"{deployment_dir}/totals",
            "window_start timestamp, user_name string",
            "total bigint, events bigint, requests bigint, revision bigint",
            revision=F.max,
        )
        super().__init__(output, partial_sums, window, deployment)
        self._seen = Table(
            spark,
            f"{deployment_dir}/requests",
            "request_id bigint, arrived_ts timestamp",
        )
        self._skipped = Table(
            spark,
            f"{deployment_dir}/skipped",
            "window_start timestamp, request_id bigint, position bigint, reason string, "
            "message string",
        )

    def run(
        self, requests: DataFrame, settings: StreamSettings, topic: str = COUNTER_TOPIC
    ) -> StreamingQuery:
        """Aggregate the requests to ``topic``, deduplicating them within and across batches."""
        exploded_df = envelopes.explode_envelopes(
            requests.where(F.col("topic") == topic)
        )
        exploded_df = exploded_df.where(F.col("status") != envelopes.EMPTY)
        decoded_df = decode_messages(exploded_df, "message", self.fields).selectExpr(
            "received_ts AS arrived_ts",
            "request_id",
            "bigint(position) AS position",
            "user_name",
            "counter",
            "if(position IS NULL, status, reason) AS reason",
            f"if(reason = '{OK}', NULL, if(position IS NULL, body, message)) AS message",
        )
        return self._run(decoded_df, settings)

    def totals(self) -> DataFrame:
        return self._sums.read().drop("revision")

    def skipped(self) -> DataFrame:
        """Return the rejected records; ``position`` is null if the whole envelope was rejected."""
        return self._skipped.read()

    def _add(self, df: DataFrame, load: Load, span: TimeSpan) -> None:
        """Aggregate new requests, marking them seen last so a retried batch finds the same ones."""
        # Duplicates share a timestamp, so only requests in the batch's time span need checking.
        seen_df = self._seen.read().where(span.covers("arrived_ts"))
        new_df = df.join(seen_df, "request_id", "left_anti")
        events_df = new_df.where(F.col("reason") == OK).drop("message").distinct()
        request_count = F.count_distinct("request_id").alias("requests")
        totals_df = compute_window_totals(
            events_df, self.window, aggregates=[request_count]
        )
        self._sums.add(
            totals_df.withColumn("revision", F.lit(self._sums.parts.version() + 1)),
            load,
        )
        rejected_df = new_df.where(F.col("reason") != OK).distinct()
        rejected_df = rejected_df.withColumn(
            "window_start", floor_time("arrived_ts", self.window)
        )
        add_part(self._skipped, rejected_df, load)
        add_part(self._seen, new_df.where("position IS NULL OR position = 0"), load)
