"""Publish the totals of closed windows, and emit corrections when they later change.

All deployments of a job publish to the same three directories::

    json           {"user":...,"total":...}, one line per window and user
    corrections    {"window_start":...,"user":...,"total":...} with the full updated total
    published      both as Parquet
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.filesystem import FileSystem
from tallyweir.functions.text import format_correction_json, format_total_json
from tallyweir.functions.time import to_micros
from tallyweir.session import empty_dataframe
from tallyweir.sinks.deltas import PartialAggregates
from tallyweir.sinks.parquet import read_if_exists, store
from tallyweir.sinks.staging import StagedFiles, list_committed_names
from tallyweir.sources.increments import TimeSpan, time_span_aggregates, get_time_span

PUBLISHED_SCHEMA = (
    "window_start timestamp, user_name string, total bigint, events bigint, json_line string, "
    "is_correction boolean, deployment_no int, revision bigint"
)
# Sentinel lower and upper bounds for timestamps, in epoch microseconds.
EARLIEST, LATEST = -(10**17), 10**18


class Publisher:
    """Publishes one deployment's ``totals``, where ``revision`` is the last commit to each total.

    Each publication is named after the revision and the latest window it covers. After a restart,
    these names determine what is still pending, so no line is written twice.
    """

    def __init__(
        self, totals: PartialAggregates, output: str, window: timedelta, deployment: int
    ):
        self._spark = totals.parts.spark
        self._totals = totals
        self._output = output
        self._window = to_micros(window)
        self._deployment = deployment
        self._revision, self._newest = 0, EARLIEST
        # The last revision whose changes are tracked, and the earliest window they may affect.
        self._followed, self._changed_from = 0, LATEST
        self._quiet_calls = 0

    def resume(self) -> None:
        """Resume from the last publication, completing it if it was interrupted."""
        name_parts = [
            name.split("_") for name in list_committed_names(self._spark, self._output)
        ]
        commits = [
            (int(parts[1]), int(parts[2]))
            for parts in name_parts
            if parts[0] == str(self._deployment)
        ]
        if commits:
            self._revision, self._newest = max(commits)
            StagedFiles(self._spark, self._output, self._name(*max(commits))).finish()
        self._followed, self._changed_from = self._revision, LATEST

    @contextmanager
    def adding(self, min_event_us: int) -> Iterator[None]:
        """Track a write to the totals for events at or after ``min_event_us`` (epoch microseconds).

        As long as every write is wrapped in this context, publishing need not scan for changes.
        """
        is_in_sync = self._totals.parts.version() == self._followed
        yield
        if is_in_sync:
            self._followed = self._totals.parts.version()
            self._changed_from = min(
                self._changed_from, min_event_us - min_event_us % self._window
            )

    def publish(self, now_us: int) -> None:
        """Publish new and changed totals of windows that ended by ``now_us`` (epoch microseconds)."""
        revision = self._totals.parts.version()
        last_ended = max(now_us - self._window, self._newest)
        is_open = F.expr(f"window_start > timestamp_micros({self._newest})")
        is_pending = is_open | (F.col("revision") > self._revision)
        pending_df = self._totals.parts.read().where(is_pending)
        if revision == self._followed and self._changed_from <= last_ended:
            span = TimeSpan(min(self._changed_from, self._newest + 1), last_ended)
        else:
            has_ended = F.unix_micros("window_start") <= last_ended
            span = get_time_span(pending_df.where(has_ended), "window_start")

        if span and self._write(
            span.covers("window_start") & is_pending, is_open, revision
        ):
            self._quiet_calls = 0
        else:
            self._quiet_calls = self._quiet_calls + 1 if pending_df.isEmpty() else 0
        # Any totals still pending belong to windows after the latest published one.
        self._followed, self._changed_from = revision, LATEST

    def await_silence(self, query: StreamingQuery, timeout: timedelta) -> None:
        """Wait until a live wall-clock query has read all its input and published those windows."""
        deadline, self._quiet_calls = time.monotonic() + timeout.total_seconds(), 0
        # Require two idle batches, as the first may have polled for input before this call.
        while self._quiet_calls < 2 and not query.awaitTermination(0.1):
            if time.monotonic() > deadline:
                raise TimeoutError(f"Windows are still open after {timeout}")

    def _write(self, is_due: Column, is_open: Column, revision: int) -> bool:
        """Publish the totals matching ``is_due`` and return whether there were any."""
        user, total = F.col("user_name"), F.col("total")
        json_line = F.when(is_open, format_total_json(user, total)).otherwise(
            format_correction_json(F.col("window_start"), user, total)
        )
        due_df = self._totals.read().where(is_due)
        due_df = due_df.select(
            "window_start",
            "user_name",
            "total",
            "events",
            json_line.alias("json_line"),
            (~is_open).alias("is_correction"),
            F.lit(self._deployment).alias("deployment_no"),
            "revision",
        )
        files = StagedFiles(
            self._spark, self._output, self._name(revision, self._newest)
        )
        observation = Observation()
        bounds = [
            agg.alias(name)
            for name, agg in time_span_aggregates("window_start").items()
        ]
        staged_df = store(
            due_df.observe(observation, *bounds), f"{files.folder}/published"
        )
        span = TimeSpan(**observation.get)
        if span.first is None:
            files.withdraw()
            return False

        if span.last > self._newest:
            staged_df.where("NOT is_correction").select("json_line").write.text(
                f"{files.folder}/json"
            )
        if span.first <= self._newest:
            corrections = staged_df.where("is_correction").select("json_line")
            corrections.write.text(f"{files.folder}/corrections")
        latest_window = max(span.last, self._newest)
        files.commit(self._name(revision, latest_window))
        self._revision, self._newest = revision, latest_window
        return True

    def _name(self, revision: int, latest_window: int) -> str:
        return f"{self._deployment}_{revision}_{latest_window}"


def read_publications(spark: SparkSession, output: str) -> DataFrame:
    """Read all totals and corrections published to ``output`` by any deployment."""
    return read_if_exists(spark, f"{output}/published", PUBLISHED_SCHEMA)


def read_published_lines(
    spark: SparkSession, output: str, folder: str = "json"
) -> DataFrame:
    """Read the ``json`` or ``corrections`` directory into a ``json_line`` column."""
    path = f"{output}/{folder}"
    if not FileSystem(spark, path).exists(path):
        return empty_dataframe(spark, "json_line string")
    return spark.read.text(path, lineSep="\n").toDF("json_line")
