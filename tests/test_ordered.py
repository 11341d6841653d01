"""Compare the block-wise window operators with pure Python reference implementations, using blocks
small enough that most rows fall on a block boundary."""

from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyweir.operators import ordered
from tallyweir.operators.groups import with_group_aggregates
from tests.support import sort_rows, collect_sorted

SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    group_sizes = {"busy": 200, None: 30, "sparse": 5, "single": 1}
    return [
        (key, position, rng.choice([None, *range(-5, 20)]))
        for key, size in group_sizes.items()
        for position in rng.sample(range(-150, 150), size)
    ]


def group_sorted_rows(rows, descending=False):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1], reverse=descending):
        groups[row[0]].append(row)
    return groups.values()


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_lag_and_lead_cross_block_boundaries(table, rows, block):
    ordering = ordered.Ordering(["key"], "place", block)
    lag_df = ordered.with_lag(table(SCHEMA, rows), ordering, before="value")
    lag_lead_df = ordered.with_lead(lag_df, ordering, after="place")
    padding = [(None, None, None)]
    assert collect_sorted(
        lag_lead_df, "key", "place", "value", "before", "after"
    ) == sort_rows(
        (*row, prev_row[2], next_row[1])
        for group in group_sorted_rows(rows)
        for prev_row, row, next_row in zip(padding + group, group, group[1:] + padding)
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_cross_block_boundaries_and_skip_nulls(table, rows, descending):
    def add(total, value):
        return total if value is None else value + (total or 0)

    ordering = ordered.Ordering(["key"], "place", 7, descending)
    totals_df = ordered.with_running_aggregates(
        table(SCHEMA, rows), ordering, total=(F.sum, "value")
    )
    assert collect_sorted(totals_df, "key", "place", "total") == sort_rows(
        (*row[:2], total)
        for group in group_sorted_rows(rows, descending)
        for row, total in zip(group, accumulate([row[2] for row in group], add))
    )


def test_as_of_lookup_aggregates_facts_at_or_before_each_probe(table, rows):
    facts = [row for row in rows if None not in row]
    probes = [
        (key, position)
        for key in ("busy", "sparse", "absent")
        for position in range(-160, 160, 9)
    ]
    result_df = ordered.lookup_aggregates_as_of(
        table("key string, place bigint", probes * 2),
        table(SCHEMA, facts),
        ordered.Ordering(["key"], "place", 7),
        highest=(F.max, "value"),
    )
    assert collect_sorted(result_df, "key", "place", "highest") == sort_rows(
        (
            key,
            position,
            max((v for k, p, v in facts if k == key and p <= position), default=None),
        )
        for key, position in set(probes)
    )


def test_median_is_exact(table, rows):
    rows = [*rows, ("even", 0, 1), ("even", 1, 100), ("void", 0, None)]
    values_by_key = {
        group[0][0]: [row[2] for row in group if row[2] is not None]
        for group in group_sorted_rows(rows)
    }
    assert collect_sorted(
        ordered.exact_median(table(SCHEMA, rows), ["key"], "value", 3)
    ) == sort_rows(
        (key, median(values)) for key, values in values_by_key.items() if values
    )


def test_long_spans_explode_to_every_step(table):
    spans_df = table(
        "name string, since timestamp, until timestamp",
        [("a", 0, 125_000), ("b", 5, 0)],
    )
    steps_df = ordered.explode_steps(
        spans_df, F.col("since"), F.col("until"), timedelta(seconds=5)
    )
    assert collect_sorted(steps_df, "name", "step_ts") == [
        ("a", step) for step in range(0, 125_001, 5)
    ]


def test_group_aggregates_are_added_to_every_row(table, rows):
    result_df = with_group_aggregates(
        table(SCHEMA, rows),
        ["key"],
        "place",
        size=(F.sum, F.lit(1)),
        least=(F.min, "place"),
    )
    assert collect_sorted(result_df, "key", "place", "size", "least") == sort_rows(
        (key, position, *((len(group), group[0][1]) if key else (None, None)))
        for group in group_sorted_rows(rows)
        for key, position, _ in group
    )
