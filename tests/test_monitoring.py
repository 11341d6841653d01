from datetime import timedelta

import pytest

from tallyweir.jobs.dashboard import build_dashboard_from_samples
from tallyweir.operators import dashboard, routing, series
from tallyweir.plans.specifications import load_specification
from tallyweir.sources.tables import INPUT_RECORDS, METRIC_SAMPLES
from tests.support import (
    HOUR_S,
    assert_same_rows,
    timestamp_at,
    collect_sorted,
    run_sql,
)


@pytest.fixture
def errors(table):
    """Return a factory that builds one error counter series from (time, value) pairs."""

    def build(*readings):
        return table(
            METRIC_SAMPLES,
            [("error_counter", "east", "run", 0, *reading) for reading in readings],
        )

    return build


def compute_error_points(samples_df, grid=dashboard.UNBOUNDED_GRID):
    spans_df = dashboard.build_value_spans(samples_df, [series.ERROR_COUNTER], grid)
    return dashboard.build_error_points(spans_df, grid)


def gauge_of(samples_df):
    return dashboard.compute_gauge_readings(
        dashboard.build_value_spans(samples_df, [series.ERROR_COUNTER])
    )


def test_counters_are_sampled_during_long_idle_periods(table):
    records_df = table(
        INPUT_RECORDS, [(0, "run", 0, 0, "a"), (1, "run", 0, 2 * HOUR_S + 1, None)]
    )
    samples_df = series.sample_counters(routing.validate_records(records_df))
    assert collect_sorted(
        samples_df, "sample_ts", "success_counter", "error_counter"
    ) == [(tick, 1, int(tick > 2 * HOUR_S)) for tick in range(0, 2 * HOUR_S + 10, 5)]


def test_forward_fills_until_next_sample_staleness_marker_or_lookback_expiry(errors):
    points_df = compute_error_points(
        errors((1, 1), (4, 2), (11, None), (20, 3), (1000, 4))
    )
    assert collect_sorted(points_df, "step_ts", "errors") == [
        (5, 2),
        (10, 2),
        *[(step, 3) for step in range(20, 320, 5)],
        (1000, 4),
    ]


def test_lookback_includes_samples_before_range_start(errors):
    grid = dashboard.TimeGrid(
        timedelta(seconds=60),
        timedelta(seconds=150),
        timestamp_at(61),
        timestamp_at(400),
    )
    points_df = compute_error_points(errors((50, 1), (290, 2), (401, 3)), grid)
    assert collect_sorted(points_df, "step_ts", "errors") == [
        (120, 1),
        (180, 1),
        (300, 2),
        (360, 2),
    ]


def test_range_without_errors_has_no_gauge_reading(errors):
    gauge_df = gauge_of(errors((295, 7), (300, 2), (305, 0), (900, 0)))
    assert collect_sorted(gauge_df, "range_end", "step_ts", "errors") == [(300, 300, 2)]


def test_single_error_free_step_ends_alert_episode(errors):
    points_df = compute_error_points(
        errors((HOUR_S - 5, 1), (HOUR_S, 4), (HOUR_S + 5, 0), (HOUR_S + 10, 2))
    )
    assert collect_sorted(dashboard.find_alert_episodes(points_df)) == [
        ("east", HOUR_S - 5, HOUR_S, 4, 1),
        ("east", HOUR_S + 10, HOUR_S + 10, 2, 1),
    ]


def test_counter_decrease_is_treated_as_reset(errors):
    samples_df = errors((0, 5), (0, 5), (30, None), (59, 8), (60, 2), (5 * HOUR_S, 2))
    assert collect_sorted(
        series.compute_counter_increase(samples_df),
        "minute_start",
        "increase",
        "resets",
    ) == [
        (0, 8, 0),
        (60, 2, 1),
        (5 * HOUR_S, 0, 0),
    ]


def test_no_scrape_gap_is_reported_after_staleness_marker(errors):
    samples_df = errors((0, 1), (7.499, 1), (14.999, None), (500, 1), (800.001, 1))
    assert collect_sorted(
        series.find_scrape_gaps(samples_df), "gap_start", "missed", "beyond_lookback"
    ) == [
        (7.499, 1, False),
        (500, 59, True),
    ]


def test_dashboard_job_writes_all_three_panels(spark, awkward_dir, tmp_path):
    build_dashboard_from_samples(METRIC_SAMPLES.load(spark, awkward_dir), str(tmp_path))
    panels = {
        "totals": "error_dashboard_job",
        "series": "error_summary",
        "gauge": "error_gauge",
    }
    for panel, spec_name in panels.items():
        panel_df = spark.read.parquet(str(tmp_path / panel))
        assert_same_rows(
            panel_df.toArrow(), run_sql(load_specification(spec_name), awkward_dir)
        )


def test_time_grid_requires_positive_step():
    with pytest.raises(ValueError):
        dashboard.TimeGrid(step=timedelta(0))
