import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyweir.sinks.deltas import PartialAggregates, RetractableRows
from tallyweir.sinks.table import Load, Table
from tests.support import collect_sorted

SCHEMA = "day string, key string, amount bigint"


def add_up(df):
    return df.groupBy("day", "key").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same table to simulate a job restart."""
    return lambda: Table(spark, str(tmp_path), SCHEMA, F.col("day"))


def test_merge_rewrites_only_affected_partitions(table, reopen):
    reopen().merge(
        table(SCHEMA, [("mon", "a", 1), ("tue:1", "a", 2), ("tue:1", "b", 4)]), add_up
    )
    original_files = reopen().read(["mon"]).inputFiles()
    reopen().merge(table(SCHEMA, [("tue:1", "a", 10), ("wed", "a", 20)]), add_up)

    assert collect_sorted(reopen().read()) == [
        ("mon", "a", 1),
        ("tue:1", "a", 12),
        ("tue:1", "b", 4),
        ("wed", "a", 20),
    ]
    assert reopen().read(["mon"]).inputFiles() == original_files


def test_append_is_idempotent_per_writer(table, reopen):
    df = table(SCHEMA, [("mon", "a", 1)])
    for load in [Load("x", 0), Load("x", 0), Load("x", 2), Load("x", 1), Load("y", 0)]:
        reopen().append(df, load)
    assert (
        reopen().read().count(),
        reopen().position("x"),
        reopen().position("z"),
    ) == (3, 2, None)


def test_periodic_compaction_preserves_sums_and_writer_positions(
    spark, table, tmp_path
):
    aggregates = PartialAggregates(
        spark, str(tmp_path), "day string, key string", "amount bigint"
    )
    df = table(SCHEMA, [("mon", "a", 1), ("mon", "a", 2)])
    for position in [*range(17), 3]:
        aggregates.add(df, Load("x", position))
    assert collect_sorted(aggregates.read()) == [("mon", "a", 51)]
    assert (aggregates.parts.read().count(), aggregates.parts.position("x")) == (2, 16)
    assert aggregates.parts.unused_folders() == []


def test_revise_writes_only_changed_rows(spark, table, tmp_path):
    sink = RetractableRows(spark, str(tmp_path), SCHEMA)
    initial_df = table(SCHEMA, [("mon", None, 1), ("mon", "b", 2), ("mon", "c", 3)])
    sink.revise(sink.read(), initial_df)
    sink.revise(initial_df, table(SCHEMA, [("mon", None, 1), ("mon", "b", 5)]))
    assert collect_sorted(sink.read()) == [("mon", None, 1), ("mon", "b", 5)]
    assert sink.parts.read().count() == 3 + 3


def test_failed_write_leaves_table_unchanged(table, reopen):
    df = table(SCHEMA, [("mon", "a", 1)])
    reopen().append(df)
    with pytest.raises(PySparkException):
        reopen().merge(
            df, lambda union_df: union_df.withColumn("amount", F.expr("amount DIV 0"))
        )
    with pytest.raises(ValueError, match="kept"):
        reopen().replace(df, partitions=["tue"])
    assert collect_sorted(reopen().read()) == [("mon", "a", 1)]


def test_drop_superseded_deletes_only_current_run_directories(table, reopen, tmp_path):
    reopen().append(table(SCHEMA, [("mon", "earlier run", 1)]))
    current_table = reopen()
    for key in ("superseded", "current"):
        current_table.replace(table(SCHEMA, [("mon", key, 1)]))
    current_table.drop_superseded()

    assert collect_sorted(current_table.read(), "key") == [("current",)]
    on_disk_df = current_table.spark.read.parquet(
        *map(str, tmp_path.rglob("*.parquet"))
    )
    assert collect_sorted(on_disk_df, "key") == [("current",), ("earlier run",)]
    unreferenced_df = current_table.spark.read.parquet(*current_table.unused_folders())
    assert collect_sorted(unreferenced_df, "key") == [("earlier run",)]


def test_concurrent_writer_cannot_overwrite_commit(table, reopen):
    df = table(SCHEMA, [("mon", "a", 1)])
    reopen().append(df)

    def combine_with_concurrent_commit(union_df):
        reopen().append(df)
        return add_up(union_df)

    with pytest.raises(FileExistsError):
        reopen().merge(df, combine_with_concurrent_commit)
    assert collect_sorted(reopen().read(), "amount") == [(1,), (1,)]
