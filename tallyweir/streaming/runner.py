"""Helpers for starting streaming queries in one of three run modes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyweir.functions.time import format_interval
from tallyweir.session import default_settings, is_local
from tallyweir.sinks.table import Load
from tallyweir.sources.increments import TimeSpan, time_span_aggregates
from tallyweir.streaming.ownership import OutputClaim
from tallyweir.workspace import staged

# Name of the observed metric that reports each batch's success and error counts in query progress.
OUTCOMES = "outcomes"
_ROWS = "_rows"

# An autoscaling cluster may have very few cores when a query first starts.
_MIN_CLUSTER_PARTITIONS = 200

_STATE_SETTINGS = {
    # Keep state on the executors' disks and upload only the changelog with each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot partition's arrivals into session windows before the shuffle rather than after.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class RunMode(Enum):
    """Controls how long a query runs. The same checkpoint can be reused across modes."""

    # Run until stopped.
    LIVE = "live"
    # Process all available input, then stop. Open windows are not published yet.
    CATCH_UP = "catch-up"
    # Process all available input, then publish all windows and stop.
    DRAIN = "drain"


@dataclass(frozen=True)
class StreamSettings:
    """Settings for a streaming query.

    ``trigger`` is the trigger interval of a live query, and a window is published ``delay`` after
    it ends. The delay never drops data: late rows still correct the results. A job with a ``name``
    is sampled by a ``StreamMonitor``.
    """

    checkpoint: str
    mode: RunMode = RunMode.LIVE
    delay: timedelta = timedelta(seconds=10)
    trigger: timedelta = timedelta(seconds=5)
    name: str | None = None

    def for_stage(self, name: str) -> "StreamSettings":
        """Return settings with a separate checkpoint for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def run_file_sink(
    spark: SparkSession, writer: DataStreamWriter, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Run a Spark file sink. A live query is returned running; other modes block until done."""
    claim = OutputClaim(spark, output, settings.checkpoint)
    claim.verify()
    query = _start(spark, writer.option("path", output), settings)
    claim.note()
    return _await_if_configured(query, settings)


def for_each_batch(
    stream: DataFrame,
    output: str,
    settings: StreamSettings,
    handler: Callable[[DataFrame, Load], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each non-empty batch and the load that makes its writes idempotent.

    The batch is staged first, so it can be read repeatedly without re-reading and decoding the
    source, and in the job's own session, where adaptive query execution is not disabled. The query
    fails to start if the data ``handler`` has written to ``output`` does not match the checkpoint.
    """
    return for_each_batch_with_metrics(
        stream, output, settings, handler, {}, output_mode
    )


def for_each_period(
    stream: DataFrame,
    output: str,
    settings: StreamSettings,
    handler: Callable[[DataFrame, Load, TimeSpan], None],
    time_col: Column | str = "arrived_ts",
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but also pass the batch's span of the non-null ``time_col``."""

    def handle_with_span(batch: DataFrame, load: Load, **bounds: int) -> None:
        handler(batch, load, TimeSpan(**bounds))

    return for_each_batch_with_metrics(
        stream, output, settings, handle_with_span, time_span_aggregates(time_col)
    )


def for_each_batch_with_metrics(
    stream: DataFrame,
    output: str,
    settings: StreamSettings,
    handler: Callable[..., None],
    metrics: Mapping[str, Column],
    output_mode: str = "append",
    split_by: str | None = None,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but pass batch aggregates to ``handler`` as keyword arguments.

    The ``metrics`` are observed while the batch is staged, so they need no extra scan. The staged
    batch is partitioned by the low-cardinality column ``split_by``, for handlers that filter on it.
    """
    spark = stream.sparkSession
    claim = OutputClaim(spark, output, settings.checkpoint)
    claim.verify()
    aggregates = [
        agg.alias(name) for name, agg in {**metrics, _ROWS: F.count("*")}.items()
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        with staged(
            batch.observe(observation, *aggregates), "batch", spark, split_by
        ) as staged_df:
            metric_values = dict(observation.get)
            if metric_values.pop(_ROWS):
                handler(
                    staged_df, Load(claim.note(batch_id), batch_id), **metric_values
                )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _await_if_configured(_start(spark, writer, settings), settings)


def _start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", settings.checkpoint)
    if settings.mode is RunMode.LIVE:
        writer = writer.trigger(processingTime=format_interval(settings.trigger))
    else:
        writer = writer.trigger(availableNow=True)

    # The checkpoint pins the number of state partitions, and Spark's default ignores core count.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    defaults = _STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    with default_settings(spark, defaults):
        return writer.start(queryName=settings.name)


def _await_if_configured(
    query: StreamingQuery, settings: StreamSettings
) -> StreamingQuery:
    if settings.mode is not RunMode.LIVE:
        query.awaitTermination()
    return query
