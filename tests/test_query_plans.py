"""Tests for the physical plan properties that determine how the core queries scale."""

import re

import pytest

from tallyweir.operators import dashboard, series
from tallyweir.plans import catalog
from tallyweir.sources.tables import METRIC_SAMPLES
from tests.support import timestamp_at, get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(catalog()[name](spark, sample_dir))


def test_totals_prune_columns_parse_once_and_aggregate_before_shuffle(plan_of):
    plan = plan_of("windowed_totals")
    assert "ReadSchema: struct<arrived_ts:timestamp,payload:binary>" in plan
    assert plan.count("parseJson") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")


def test_decoding_and_partial_aggregation_share_one_codegen_stage(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(catalog()["windowed_totals"](session, sample_dir))
    assert set(re.findall(r"\*\((\d+)\)", plan[plan.index("Exchange") :])) == {"1"}


def test_consumer_lag_does_not_rescan_topic_messages(spark, sample_dir):
    input_files = catalog()["consumer_lag"](spark, sample_dir).inputFiles()
    assert not [path for path in input_files if "topic_messages" in path]


def test_latest_run_status_applies_semi_join_before_aggregation(plan_of):
    plan = plan_of("latest_run_status")
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_gauge_explodes_spans_by_range_instead_of_step(plan_of):
    strides = re.findall(
        r"explode\(sequence\(_from.*Some\((\d+)\)", plan_of("error_gauge")
    )
    assert strides == ["300000000"]


def test_rankings_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_users_hourly"))


def test_dashboard_pushes_down_metric_and_time_range_filters(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    grid = dashboard.TimeGrid(start=timestamp_at(0), end=timestamp_at(300))
    samples_df = METRIC_SAMPLES.load(session, sample_dir)
    spans_df = dashboard.build_value_spans(samples_df, [series.ERROR_COUNTER], grid)
    [pushed_filters] = set(
        re.findall(r"PushedFilters: \[(.*?)\]", get_physical_plan(spans_df))
    )
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(metric", "GreaterThan(sample_ts", "LessThanOr")
    )
