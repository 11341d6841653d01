"""Topic partition health metrics: skew, offset gaps and consumer lag.

A topic has a few very large partitions, so these operators avoid sorting one in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.numbers import zero_if_null
from tallyweir.functions.time import MILLISECOND, MINUTE, elapsed_units
from tallyweir.operators.ordered import Ordering, lookup_aggregates_as_of, with_lag
from tallyweir.workspace import materialize

# Offsets are unique within a partition, so this also caps the number of rows per block.
_OFFSETS_PER_BLOCK = 1_000_000
_BY_OFFSET = Ordering(["partition_no"], "offset_no", _OFFSETS_PER_BLOCK)
_BY_ARRIVAL = Ordering(["partition_no"], "arrived_ts", MINUTE)
# The range join compares each message with every commit in its block, so keep these blocks small.
_OFFSET_INTERVAL_ORDERING = Ordering(["partition_no"], "offset_no", 10_000)
_ARRIVAL_INTERVAL_ORDERING = Ordering(["partition_no"], "arrived_ts", 10 * MINUTE)


def partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's message count relative to the mean, and its most frequent key."""
    key_stats = messages.groupBy("partition_no", "msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    partition_stats = key_stats.groupBy("partition_no").agg(
        F.sum("messages").alias("messages"),
        zero_if_null(F.sum("payload_bytes")).alias("payload_bytes"),
        F.expr("sum(if(msg_key IS NULL, messages, 0)) AS keyless"),
        F.expr("min_by(msg_key, (msg_key IS NULL, -messages, msg_key)) AS top_key"),
        F.expr("max(if(msg_key IS NULL, 0, messages)) AS top_key_messages"),
    )
    # A global window is safe here: there is only one row per topic partition.
    mean_messages = F.avg("messages").over(Window.partitionBy())
    return partition_stats.select(
        "partition_no",
        "messages",
        "payload_bytes",
        (F.col("messages") / mean_messages).alias("load_ratio"),
        "keyless",
        "top_key",
        "top_key_messages",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each partition's first and last message."""
    offsets = messages.select("partition_no", "offset_no", "arrived_ts")
    return (
        with_lag(offsets, _BY_OFFSET, before_offset="offset_no", before_ts="arrived_ts")
        .where("offset_no - before_offset > 1")
        .selectExpr(
            "partition_no",
            "before_offset + 1 AS first_missing",
            "offset_no - before_offset - 1 AS missing",
            "before_ts",
            "arrived_ts AS after_ts",
        )
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the consumer lag at each commit, in offsets and in milliseconds.

    Offsets are not assumed to increase with time, so this uses two as-of lookups: the highest
    offset that had arrived by commit time, and the earliest arrival among unconsumed offsets.
    """
    commits = (
        commits.where("next_offset IS NOT NULL")
        .distinct()
        .withColumnsRenamed({"committed_ts": "arrived_ts", "next_offset": "offset_no"})
    )
    messages = materialize(
        messages.select("partition_no", "offset_no", "arrived_ts"), "positions"
    )
    arrivals = messages.groupBy("partition_no", "arrived_ts").agg(
        F.max("offset_no").alias("top")
    )
    offsets = messages.withColumnRenamed("arrived_ts", "message_ts")
    latest_offsets = lookup_aggregates_as_of(
        commits, arrivals, _BY_ARRIVAL, last_offset=(F.max, "top")
    )
    oldest_unconsumed = lookup_aggregates_as_of(
        commits, offsets, _BY_OFFSET.reversed(), waiting_ts=(F.min, "message_ts")
    )
    commits = commits.join(latest_offsets, ["partition_no", "arrived_ts"])
    commits = commits.join(oldest_unconsumed, ["partition_no", "offset_no"])
    return commits.select(
        "group_name",
        "partition_no",
        F.col("arrived_ts").alias("committed_ts"),
        F.col("offset_no").alias("next_offset"),
        F.expr("last_offset + 1 AS end_offset"),
        F.expr("greatest(last_offset + 1 - offset_no, 0) AS lag_offsets"),
        F.greatest(
            elapsed_units("waiting_ts", "arrived_ts", MILLISECOND), F.lit(0)
        ).alias("lag_ms"),
    )


def preaggregate_between_commits(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Pre-aggregate ``messages`` without changing :func:`consumer_lag` for ``commits``.

    Lag depends only on a maximum offset and a minimum arrival time, so messages that fall between
    the same commits, by both time and offset, can be reduced to one row with those two values.
    """
    commit_times = commits.selectExpr("partition_no", "committed_ts AS arrived_ts")
    consumed_offsets = commits.selectExpr(
        "partition_no", "next_offset - 1 AS offset_no"
    )
    df = messages.select("partition_no", "offset_no", "arrived_ts")
    df = _with_interval_end(df, commit_times, _ARRIVAL_INTERVAL_ORDERING)
    df = _with_interval_end(df, consumed_offsets, _OFFSET_INTERVAL_ORDERING)
    return (
        df.groupBy(df.drop("offset_no", "arrived_ts").columns)
        .agg(
            F.max("offset_no").alias("offset_no"),
            F.min("arrived_ts").alias("arrived_ts"),
        )
        .select("partition_no", "offset_no", "arrived_ts")
    )


def find_consumer_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that rewound a consumer group; ``again`` counts the replayed offsets.

    For commits with the same timestamp, the highest offset is used. Expired commits are skipped.
    """
    committed_offsets = (
        commits.where("next_offset IS NOT NULL")
        .groupBy("group_name", "partition_no", "committed_ts")
        .agg(F.max("next_offset").alias("to_offset"))
    )
    ordering = Ordering(["group_name", "partition_no"], "committed_ts", 5 * MINUTE)
    return (
        with_lag(committed_offsets, ordering, from_offset="to_offset")
        .where("to_offset < from_offset")
        .selectExpr(
            *ordering.keys,
            "committed_ts",
            "from_offset",
            "to_offset",
            "from_offset - to_offset AS again",
        )
    )


def _with_interval_end(
    df: DataFrame, boundaries: DataFrame, ordering: Ordering
) -> DataFrame:
    """Add each row's block and the first boundary at or after the row within that block."""
    order_col = ordering.position
    block_col = ordering.block_column
    intervals = ordering.cut(boundaries).select(
        F.col("partition_no").alias("_partition"),
        F.col(block_col).alias("_block"),
        F.lag(order_col).over(ordering.within_block()).alias("_after"),
        F.col(order_col).alias(f"_{order_col}_end"),
    )
    join_condition = F.expr(
        f"partition_no = _partition AND {block_col} = _block "
        f"AND (_after IS NULL OR {order_col} > _after) AND {order_col} <= _{order_col}_end"
    )
    intervals = intervals.where(f"NOT _after <=> _{order_col}_end")
    joined = ordering.cut(df).join(intervals, join_condition, "left")
    return joined.drop("_partition", "_block", "_after")
