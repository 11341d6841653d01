"""Tests for the models, using synthetic data with known structure and held-out data."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tallyweir.models import log_templates, run_duration, run_failure, segments, traffic
from tallyweir.plans import models
from tallyweir.sources.history import load_runs_with_counts
from tallyweir.sources.tables import TOPIC_MESSAGES
from tests.support import DAY_S, HOUR_S, collect_sorted

RUNS_SCHEMA = (
    "job_id string, jar_version string, submitted_by string, rerun_of string, parallelism int, "
    "success_count bigint, error_count bigint, state string, duration_ms bigint"
)
PROFILES_SCHEMA = (
    "user_name string, events bigint, mean_size double, night_share double"
)
TEXTS_SCHEMA = (
    "source string, level string, logger string, seen_ts timestamp, text string"
)


def area_under_curve(predictions) -> float:
    positive_scores, negative_scores = (
        np.array([score for label, score in predictions if label == target])
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_failure_model_beats_release_failure_rate_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = run_failure.label_runs(load_runs_with_counts(spark, data_dir))
    history = collect_sorted(labelled_df, "held_out", "jar_version", "failed")
    outcomes = defaultdict(list)
    for held_out, release, failed in history:
        if not held_out:
            outcomes[release].append(failed)
    baseline = [
        (failed, np.mean(outcomes[release]))
        for is_held_out, release, failed in history
        if is_held_out
    ]

    predictions = collect_sorted(
        models.run_failure_model(spark, data_dir), "failed", "score"
    )
    assert len(predictions) == len(baseline)
    assert area_under_curve(predictions) > area_under_curve(baseline) + 0.02


def test_saved_failure_model_scores_edge_cases_after_single_class_training(
    table, tmp_path
):
    training_rows = [
        (f"{i}f", "1.0", "cron", None, 1, 5, 0, "FINISHED", 1) for i in range(5)
    ]
    path = str(tmp_path / "model")
    run_failure.train_failure_model(
        run_failure.label_runs(table(RUNS_SCHEMA, training_rows)), path
    )
    edge_cases = [
        ("a", None, None, None, None, 0, 0, None, None),
        ("b", "9", "x", "a", -1, 0, 9, "", 0),
    ]
    scores = collect_sorted(
        run_failure.score_runs(table(RUNS_SCHEMA, edge_cases), path), "score"
    )
    assert len(scores) == 2 and all(0 <= score <= 1 for (score,) in scores)


def test_duration_regression_returns_null_for_degenerate_input(table):
    timings = {
        "sloped": [(0, 100), (20, 130), (40, 160)],
        "flat": [(0, 100), (20, 100), (40, 100)],
        "one load": [(6, 1), (6, 2), (6, 3)],
        "too few": [(0, 1), (2, 2)],
    }
    rows = [
        ("id", release, None, None, 2, records, 0, "FINISHED", duration)
        for release, points in timings.items()
        for records, duration in points
    ]
    assert collect_sorted(
        run_duration.fit_duration_model(table(RUNS_SCHEMA, rows))
    ) == [
        ("flat", 3, 100, 0, None),
        ("one load", 3, None, None, None),
        ("sloped", 3, pytest.approx(100), pytest.approx(3), pytest.approx(1)),
        ("too few", 2, None, None, None),
    ]


def test_forecast_beats_hourly_mean_baseline_on_held_out_day(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecasts = collect_sorted(models.traffic_forecast(spark, data_dir))
    holdout_start = min(hour for _, hour, _, _ in forecasts)
    arrivals = collect_sorted(
        TOPIC_MESSAGES.load(spark, data_dir), "arrived_ts", "partition_no"
    )
    train_hours = (holdout_start - arrivals[0][0] // DAY_S * DAY_S) / HOUR_S
    train_counts = Counter(
        partition for time, partition in arrivals if time < holdout_start
    )

    model_error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    baseline_error = sum(
        abs(actual - train_counts[partition_no] / train_hours)
        for partition_no, _, actual, _ in forecasts
    )
    assert model_error < 0.75 * baseline_error


def test_forecast_learns_daily_seasonality_without_data_leakage(table):
    history = [(0, day * DAY_S + 9 * HOUR_S) for day in range(8) for _ in range(4)]

    def run_backtest(holdout_rows):
        arrivals_df = table(
            "partition_no bigint, arrived_ts timestamp", history + holdout_rows
        )
        return collect_sorted(traffic.backtest_last_day(arrivals_df).drop("actual"))

    low_traffic_forecast = run_backtest([(0, 8 * DAY_S)])
    assert low_traffic_forecast == run_backtest(
        [(0, 8 * DAY_S + 5 * HOUR_S)] * 50 + [(1, 8 * DAY_S)]
    )
    assert [value for _, _, value in low_traffic_forecast] == pytest.approx(
        [0] * 9 + [4] + [0] * 14
    )


def test_segmentation_recovers_known_clusters_regardless_of_partitioning(table):
    rng = Random(6)
    clusters = {
        "rare": (1, 1, 0.1, 300),
        "nightly": (3, 1, 0.9, 40),
        "big": (4, 8, 0.2, 25),
    }
    clusters["busy"] = (8, 1, 0.4, 10)
    rows = [
        (
            f"{cluster} {i}",
            round(math.exp(rng.gauss(log_events, 0.2))),
            math.exp(rng.gauss(log_size, 0.2)),
            rng.gauss(night_share, 0.02),
        )
        for cluster, (log_events, log_size, night_share, num_users) in clusters.items()
        for i in range(num_users)
    ]
    actual = collect_sorted(
        segments.segment_users(table(PROFILES_SCHEMA, rows)), "user_name", "segment"
    )
    assert {(name.split()[0], segment) for name, segment in actual} == set(
        zip(clusters, range(4))
    )
    shuffled_df = table(PROFILES_SCHEMA, rows[::-1]).repartition(7)
    assert actual == collect_sorted(
        segments.segment_users(shuffled_df), "user_name", "segment"
    )


def test_identical_profiles_share_a_segment(table):
    profiles_df = table(PROFILES_SCHEMA, [(name, 3, 0.0, 1.0) for name in "abc"])
    assert collect_sorted(segments.segment_users(profiles_df), "segment") == [(0,)] * 3


def test_log_mining_groups_similar_messages_and_flags_new_templates(table):
    # These log messages are synthetic.
    hosts = ["ash", "birch", "cedar", "elm", "fir", "oak"]
    logs = [
        (i, f"Lost contact with {host} after {i}.5 s") for i, host in enumerate(hosts)
    ]
    logs += [(9, f"Row '{text}' failed") for text in ("it's", "", "a b c")]
    logs += [
        (9, "Boom 0123456789abcdef0123\n\tat a.B(B.java:1)\n\tat c.D(D.java:2)"),
        (9, " "),
    ]
    logs += [(9, "Upload is now complete"[:end]) for end in [None] * 50 + [-1, -2, -3]]
    logs += [(3 * DAY_S, "Disk is full on the only volume")]
    templates_df = log_templates.mine_log_templates(
        table(TEXTS_SCHEMA, [("log", "", "", *entry) for entry in logs])
    )
    assert collect_sorted(templates_df, "template", "occurrences", "is_new") == [
        ("Boom <id> <stack>", 1, False),
        ("Disk is full on the only volume", 1, True),
        ("Lost contact with <*> after <num> s", 6, False),
        ("Row <text> failed", 3, False),
        ("Upload is now <*>", 3, False),
        ("Upload is now complete", 50, False),
    ]
