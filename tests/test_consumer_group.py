"""Tests for the rows a consumer group commits per batch and the commit's physical plan."""

from tallyweir.sinks.table import Load
from tallyweir.streaming import consumer_group
from tallyweir.streaming.consumer_group import ConsumerGroup
from tests.support import collect_sorted

DECODED_SCHEMA = (
    "partition_no bigint, offset_no bigint, arrived_ts timestamp, counter int"
)


def test_commit_shuffles_by_partition_once(spark, table, tmp_path, monkeypatch):
    group = ConsumerGroup(spark, str(tmp_path), "g")
    captured_dfs = []
    batch_df = table(DECODED_SCHEMA, [(0, 1, 1, 1)])
    group.start_at(consumer_group.get_latest_offsets(batch_df))
    monkeypatch.setattr(
        consumer_group, "add_part", lambda _, df, load: captured_dfs.append(df)
    )
    group.commit(batch_df, Load("w", 0))
    plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("HashAggregate") == 2


def test_commits_preserve_nulls_duplicates_and_idle_partitions(spark, table, tmp_path):
    group = ConsumerGroup(spark, str(tmp_path), "g")
    max_int = 2**31 - 1
    rows = [
        (0, 4, 10, max_int),
        (0, 4, 10, max_int),
        (1, None, None, None),
        (None, 7, 20, 3),
    ]
    group.commit(table(DECODED_SCHEMA, rows), Load("w", 0))
    group.commit(table(DECODED_SCHEMA, []), Load("w", 1))
    columns = (
        "commit_no",
        "partition_no",
        "next_offset",
        "committed_ts",
        "messages",
        "counter_sum",
    )
    actual = collect_sorted(group.commits(), *columns)
    assert len(actual) == 6
    assert set(actual) == {
        (1, 0, 5, 20, 2, 2 * max_int),
        (1, 1, None, 20, 1, 0),
        (1, None, 8, 20, 1, 3),
        (2, 0, 5, 20, 0, 0),
        (2, 1, None, 20, 0, 0),
        (2, None, 8, 20, 0, 0),
    }
