"""Track a job's progress through the topic as consumer group offset commits.

Spark stores offsets in its checkpoint, where other tools cannot see them, and a file source has no
"latest" starting offsets. A consumer group provides both. Each commit has one row per partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweir.operators.partitions import preaggregate_between_commits, consumer_lag
from tallyweir.sinks.deltas import add_part
from tallyweir.sinks.table import Load, Table
from tallyweir.sources.tables import CONSUMER_COMMITS
from tallyweir.workspace import materialize

_SCHEMA = (
    f"{CONSUMER_COMMITS.schema}, commit_no bigint, messages bigint, counter_sum bigint"
)
# A group has a single writer, so a fixed ID lets readers look up its progress without the query ID.
_WRITER_ID = "group"


def get_latest_offsets(messages: DataFrame) -> DataFrame:
    """Return the per-partition offsets of a group that has consumed all of ``messages``."""
    return _positions(messages.groupBy("partition_no").agg(*_reached()))


class ConsumerGroup:
    """A consumer group stored at ``path``. Like a job's output, it is tied to one checkpoint.

    Each commit has a row for every partition seen so far. ``next_offset`` is the highest consumed
    offset plus one. The commit timestamp is the latest arrival consumed across all partitions, so a
    replayed batch produces the same commit. ``messages`` and ``counter_sum`` cover the messages
    consumed since the previous commit.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.name = name
        self._start = Table(spark, f"{path}/start", _SCHEMA)
        self._later = Table(spark, f"{path}/commits", _SCHEMA)

    def start_at(self, position: DataFrame) -> None:
        """Save the starting offsets as commit 0. This is a no-op if the group has any commits.

        Pass :func:`get_latest_offsets` to skip the backlog, or another group's :meth:`position` to
        resume from its offsets. Partitions not listed are read from the earliest offset.
        """
        if not self._later.version():
            zero_counts = {"messages": F.lit(0), "counter_sum": F.lit(0)}
            initial_commit = self._numbered(position.withColumns(zero_counts), 0)
            self._start.append(initial_commit, Load(_WRITER_ID, 0))

    def unread(self, messages: DataFrame) -> DataFrame:
        """Return the messages at or after the saved starting offsets, regardless of timestamp."""
        start_offsets = self._start.read().selectExpr(
            "partition_no", "next_offset AS _start"
        )
        joined = messages.join(F.broadcast(start_offsets), "partition_no", "left")
        return joined.where("_start IS NULL OR offset_no >= _start").select(
            messages.columns
        )

    def commit(self, decoded_df: DataFrame, load: Load) -> None:
        """Commit offsets for a micro-batch of decoded messages. Call after writing its results."""
        consumed = decoded_df.selectExpr(
            "partition_no",
            "offset_no + 1 AS next_offset",
            "arrived_ts AS committed_ts",
            "1 AS messages",
            "counter AS counter_sum",
        )
        offsets = (
            consumed.unionByName(self.position(), allowMissingColumns=True)
            .groupBy("partition_no")
            .agg(
                *[F.max(name).alias(name) for name in ("next_offset", "committed_ts")],
                *[
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("messages", "counter_sum")
                ],
            )
        )
        commit_no = load.position + 1
        add_part(
            self._later,
            self._numbered(_positions(offsets), commit_no),
            Load(_WRITER_ID, commit_no),
        )

    def commits(self) -> DataFrame:
        """Return all commits, with the ``consumer_commits`` columns first."""
        return self._start.read().union(self._later.read())

    def last_commit_no(self) -> int:
        return self._later.position(_WRITER_ID) or 0

    def position(self) -> DataFrame:
        """Return each partition's ``next_offset`` and ``committed_ts`` from the latest commit."""
        latest_commit = self.commits().where(
            F.col("commit_no") == self.last_commit_no()
        )
        return latest_commit.select("partition_no", "next_offset", "committed_ts")

    def lag(self, messages: DataFrame) -> DataFrame:
        """Return each commit with its consumer lag behind ``messages`` at commit time."""
        # Materialize the commits: they span many small files and are reused by every step below.
        commits = materialize(self.commits(), "commits")
        join_keys = ["group_name", "partition_no", "committed_ts", "next_offset"]
        lag = consumer_lag(
            commits.select(join_keys), preaggregate_between_commits(commits, messages)
        )
        return commits.join(lag, join_keys)

    def current_lag(self, messages: DataFrame) -> DataFrame:
        """Return the latest commit's lag per partition, as of the topic's latest arrival time.

        For partitions the group has not consumed yet, lag is measured from the earliest offset.
        """
        bounds = messages.groupBy("partition_no").agg(
            F.min("offset_no").alias("first_offset"),
            F.max("arrived_ts").alias("committed_ts"),
        )
        offsets = _positions(bounds).join(
            self.position().drop("committed_ts"), "partition_no", "left"
        )
        offsets = offsets.withColumn(
            "next_offset", F.coalesce("next_offset", "first_offset")
        )
        return consumer_lag(
            offsets.withColumn("group_name", F.lit(self.name)), messages
        )

    def _numbered(self, position: DataFrame, commit_no: int) -> DataFrame:
        commit_metadata = {
            "group_name": F.lit(self.name),
            "commit_no": F.lit(commit_no),
        }
        return position.withColumns(commit_metadata).coalesce(1)


def _reached() -> tuple[Column, Column]:
    return (F.max("offset_no") + 1).alias("next_offset"), F.max("arrived_ts").alias(
        "committed_ts"
    )


def _positions(partitions: DataFrame) -> DataFrame:
    return partitions.withColumn(
        "committed_ts", F.max("committed_ts").over(Window.partitionBy())
    )
