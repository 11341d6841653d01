from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyweir.operators import totals
from tests.support import HOUR_S, collect_sorted


@pytest.fixture
def events(table):
    return lambda *rows: table(
        "arrived_ts timestamp, user_name string, counter int", rows
    )


def test_events_in_same_window_aggregate_to_one_json_line(events):
    json_df = totals.with_json_line(
        totals.compute_window_totals(events(*[(1, "ada", 2)] * 4))
    )
    assert collect_sorted(json_df, "json_line") == [('{"user":"ada","total":8}',)]


def test_windows_are_start_inclusive_and_keep_zero_totals(events):
    events_df = events(
        (-1e-6, "a", 1), (0, "a", 2), (4.999999, "a", -2), (5, "a", 4), (5, "A", 8)
    )
    assert collect_sorted(totals.compute_window_totals(events_df)) == [
        (-5, "a", 1, 1),
        (0, "a", 0, 2),
        (5, "A", 8, 1),
        (5, "a", 4, 1),
    ]


def test_grouping_key_window_duration_and_extra_aggregates_are_configurable(events):
    events_df = events((0, "a", 1), (59, "A", 2), (60, "a", 4))
    minute_totals_df = totals.compute_window_totals(
        events_df,
        timedelta(minutes=1),
        by=[F.lower("user_name")],
        aggregates=[F.max("counter")],
    )
    assert collect_sorted(minute_totals_df) == [(0, "a", 3, 2, 2), (60, "a", 4, 1, 4)]


def test_json_line_escapes_only_required_characters_in_user_names(events):
    json_df = totals.with_json_line(
        totals.compute_window_totals(events((0, '"\\\n\x1f/\x7fé🦊', -1)))
    )
    assert collect_sorted(json_df, "json_line") == [
        ('{"user":"\\"\\\\\\n\\u001F/\x7fé🦊","total":-1}',)
    ]


def test_totals_wrap_on_int32_overflow(events):
    int_max, int_min = 2**31 - 1, -(2**31)
    events_df = events(
        (0, "a", int_max),
        (0, "a", 1),
        (0, "b", int_min),
        (0, "b", -1),
        (0, "c", int_min),
    )
    wrapped_df = totals.wrap_to_int32(totals.compute_window_totals(events_df))
    assert collect_sorted(
        wrapped_df, "user_name", "total", "exact_total", "wrapped"
    ) == [
        ("a", int_min, int_max + 1, True),
        ("b", int_max, int_min - 1, True),
        ("c", int_min, int_min, False),
    ]


def test_lifetime_totals_include_display_string(events):
    lifetime_df = totals.compute_lifetime_totals(events((9, "", -5), (1, "", 2)))
    assert collect_sorted(lifetime_df) == [("", -3, 2, 1, 9, "User:  / counter: -3")]


def test_rollup_counts_distinct_windows_across_users(events):
    rollup_df = totals.roll_up_totals(
        events((0, "a", 1), (1, "b", 2), (55, "b", 4), (60, "b", 8))
    )
    assert collect_sorted(
        rollup_df.where("grain = 'hour'"), "user_name", "total", "events", "windows"
    ) == [
        (None, 15, 4, 3),
        ("a", 1, 1, 1),
        ("b", 14, 3, 3),
    ]


def test_top_users_breaks_ties_by_name_and_computes_shares_over_all_users(events):
    events_df = events(
        (0, "b", 5), (0, "a", 5), (0, "c", 2), (0, "c", 2), (HOUR_S, "c", -1)
    )
    assert collect_sorted(
        totals.get_top_users(events_df, timedelta(hours=1), size=2)
    ) == [
        (0, 1, "a", 5, 1, 0.25),
        (0, 2, "b", 5, 1, 0.25),
        (HOUR_S, 1, "c", -1, 1, 1.0),
    ]
