import json
from collections import defaultdict
from random import Random

import pytest

from tallyweir.operators.dashboard import TimeGrid, compute_totals_at
from tallyweir.operators.labels import LabelMatcher, Panel, range_query, with_labels
from tallyweir.plans.monitoring import dashboard_by_label
from tallyweir.sources.tables import METRIC_SAMPLES
from tests.support import timestamp_at, get_physical_plan, collect_sorted

LABELLED_SCHEMA = "metric string, labels map<string, string>, sample_ts timestamp, sample_value bigint"


def test_series_identity_ignores_label_order_and_null_labels(table):
    samples = [
        ("up", [("zone", "a"), ("pod.name", 'x"\x1f')], 0, 1),
        ("up", [("pod.name", 'x"\x1f'), ("rack", None), ("zone", "a")], 5, 2),
        ("up", None, 5, 4),
        ("up", [], 10, None),
    ]
    panels = {"pods": Panel("up", by=["zone", "pod.name"]), "all": Panel("up")}
    pod_labels = '{"pod.name":"x\\"\\u001F","zone":"a"}'
    empty_labels = '{"pod.name":"","zone":""}'
    assert collect_sorted(range_query(table(LABELLED_SCHEMA, samples), panels)) == [
        *[("all", "{}", *point) for point in [(0, 1, 1), (5, 6, 2), (10, 2, 1)]],
        ("pods", empty_labels, 5, 4, 1),
        *[("pods", pod_labels, *point) for point in [(0, 1, 1), (5, 2, 1), (10, 2, 1)]],
    ]


def test_matchers_treat_missing_label_as_empty(table):
    zones = [[("zone", zone)] for zone in ("eu", "eu-1", "eu\n", "")] + [[]]
    samples_df = table(
        LABELLED_SCHEMA, [("up", labels, 0, 2**n) for n, labels in enumerate(zones)]
    )
    expected = {
        "= eu": 1,
        "!= eu": 30,
        "= ": 24,
        "=~ us|eu": 1,
        "=~ eu.*": 3,
        "!~ (?s).+": 24,
    }
    panels = {
        expr: Panel("up", [LabelMatcher("zone", *expr.split(" "))]) for expr in expected
    }
    assert (
        dict(collect_sorted(range_query(samples_df, panels), "panel", "total"))
        == expected
    )
    with pytest.raises(ValueError):
        LabelMatcher("zone", "==", "eu")


def test_range_query_with_custom_step_and_lookback_matches_brute_force(table):
    rng, series = Random(0), defaultdict(dict)
    for _ in range(600):
        labels = tuple((name, rng.choice("ab")) for name in "xyz" if rng.random() < 0.7)
        series[labels][rng.randrange(200)] = rng.choice([None, 0, 3, 2**40])
    samples = [
        ("up", rng.sample(labels, len(labels)), *sample)
        for labels, values in series.items()
        for sample in [*values.items()] * 2
    ]
    expected = defaultdict(list)
    for labels, values in series.items():
        for step in range(36, 151, 12):
            in_lookback = [second for second in values if step - 20 < second <= step]
            if (
                dict(labels).get("x") != "a"
                and in_lookback
                and values[max(in_lookback)] is not None
            ):
                group = json.dumps(
                    {"z": dict(labels).get("z", "")}, separators=(",", ":")
                )
                expected[group, step].append(values[max(in_lookback)])

    grid = TimeGrid(
        timestamp_at(12) - timestamp_at(0),
        timestamp_at(20) - timestamp_at(0),
        timestamp_at(25),
        timestamp_at(150),
    )
    panel = Panel("up", [LabelMatcher("x", "!=", "a")], by=["z"])
    actual = collect_sorted(
        range_query(table(LABELLED_SCHEMA, samples), {"p": panel}, grid).drop("panel")
    )
    assert actual == sorted(
        (*key, sum(values), len(values)) for key, values in expected.items()
    )


def test_all_panels_share_one_window_operator(spark, sample_dir):
    assert (
        get_physical_plan(dashboard_by_label(spark, sample_dir)).count("Window [") == 1
    )


def test_computes_totals_between_grid_steps(table):
    readings = [(1, 3), (2.5, 4), (3, None), (4, 9)]
    samples_df = table(
        METRIC_SAMPLES,
        [("error_counter", "east", "run", 0, *reading) for reading in readings],
    )
    instants = [timestamp_at(second) for second in (0.5, 2.4, 2.5, 3.5, 303.9, 304)]
    actual = collect_sorted(
        compute_totals_at(samples_df, instants), "step_ts", "error_total"
    )
    assert actual == [(2.4, 3), (2.5, 4), (303.9, 9)]
