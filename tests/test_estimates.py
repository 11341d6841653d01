"""Compare sketches and samples with exact results on inputs large enough to force approximation."""

from collections import Counter
from random import Random

import pytest

from tallyweir.operators import rejects, sketches
from tallyweir.plans import totals
from tallyweir.plans.specifications import with_dependencies
from tallyweir.sources.tables import TOPIC_MESSAGES
from tests.support import (
    DAY_S,
    HOUR_S,
    BASE_TIME,
    timestamp_at,
    collect_sorted,
    run_sql,
)

EVENTS_SCHEMA = "arrived_ts timestamp, user_name string"


@pytest.fixture(scope="module")
def arrivals():
    """Skewed Sunday and Monday events: one hot key, a few heavy users and a long tail."""
    rng = Random(4)
    users = ["huge"] * 30_000 + [""] * 1100 + ["large"] * 1300 + ["modest"] * 350
    users += [f"small {rng.randrange(45_000)}" for _ in range(67_250)]
    hours = [-HOUR_S, 0, 0, 0, HOUR_S]
    return [(rng.choice(hours) + rng.randrange(HOUR_S), user) for user in users]


def test_estimates_active_users_from_hourly_sketches(table, arrivals):
    sketches_df = sketches.build_hourly_user_sketches(
        table(EVENTS_SCHEMA, [*arrivals, (3 * DAY_S, "")])
    )
    grain_seconds = {"hour": HOUR_S, "day": DAY_S, "week": 7 * DAY_S}
    estimates = collect_sorted(sketches.estimate_active_users(sketches_df))
    assert Counter(grain for grain, *_ in estimates) == {"hour": 4, "day": 3, "week": 2}
    for grain, start, events, users in estimates:
        names = [
            u
            for t, u in [*arrivals, (3 * DAY_S, "")]
            if start <= t < start + grain_seconds[grain]
        ]
        assert (events, users) == (len(names), pytest.approx(len(set(names)), rel=0.03))


def test_heavy_hitters_have_no_false_positives_or_negatives(table, arrivals):
    monday_counts = Counter(user for time, user in arrivals if time >= 0)
    heavy_hitters_df = sketches.find_heavy_hitters(
        table(EVENTS_SCHEMA, arrivals).repartition(8)
    )
    actual = [
        row[1:]
        for row in collect_sorted(heavy_hitters_df)
        if row[0] == BASE_TIME.date()
    ]
    assert [user for user, _, _ in actual] == ["", "huge", "large"]
    for user, events, day_events in actual:
        assert day_events == monday_counts.total()
        assert events == pytest.approx(monday_counts[user], abs=0.001 * day_events)


def test_delay_quantiles_are_observed_values_within_rank_error(table):
    rng = Random(5)
    delays = sorted(
        round(rng.paretovariate(0.7) * 1000) % 10**9 - 5000 for _ in range(60_000)
    )
    rows = [(i, 0, 0, -delay / 1000, None, None) for i, delay in enumerate(delays)]
    messages_df = table(
        TOPIC_MESSAGES, [*rows, (-1, 0, 0, None, None, None)]
    ).repartition(8)
    [(_, _, count, min_delay, *quantiles, max_delay)] = collect_sorted(
        sketches.estimate_delay_quantiles(messages_df)
    )
    assert (count, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
    for q, estimate in zip([0.5, 0.95, 0.99], quantiles):
        assert (
            estimate in delays[round((q - 0.002) * count) : round((q + 0.002) * count)]
        )


def test_reject_sample_is_uniform_and_independent_of_row_order(table):
    rows = [
        (i, 0, i // 400 * DAY_S + i % 400, None, None, b"{", "many")
        for i in range(6000)
    ]
    rows += [(i, 1, 0, None, None, None, "few") for i in range(3)]
    schema = f"{TOPIC_MESSAGES.schema}, reason string"
    sample = collect_sorted(rejects.sample_rejects(table(schema, rows)))

    assert sample == collect_sorted(
        rejects.sample_rejects(table(schema, rows[::-1]).repartition(5))
    )
    strata = Counter((day, reason, size) for _, _, day, reason, size, _ in sample)
    assert Counter(
        (size, sample_size) for (_, _, size), sample_size in strata.items()
    ) == {
        (400, 20): 15,
        (3, 3): 1,
    }
    first_half_offsets = [
        offset
        for partition, offset, *_ in sample
        if partition == 0 and offset % 400 < 200
    ]
    assert 120 <= len(first_half_offsets) <= 180


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_estimates_from_stored_messages_are_within_error_bounds(
    request, spark, dataset
):
    data_dir = request.getfixturevalue(dataset)
    statement = (
        "-- uses: windowed_events\nSELECT arrived_ts, user_name FROM windowed_events"
    )
    events = run_sql(with_dependencies(statement), data_dir).to_pylist()
    day_counts = Counter(row["arrived_ts"].date() for row in events)
    user_counts = Counter(
        (row["arrived_ts"].date(), row["user_name"]) for row in events
    )

    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted(totals.approx_heavy_users(spark, data_dir))
    }
    assert heavy_hitters.keys() <= user_counts.keys()
    for (day, user), count in user_counts.items():
        if (day, user) in heavy_hitters:
            assert count >= 0.005 * day_counts[day]
            assert heavy_hitters[day, user] == (
                pytest.approx(count, abs=day_counts[day] / 1000),
                day_counts[day],
            )
        else:
            assert count < 0.01 * day_counts[day]

    daily_df = totals.approx_active_users(spark, data_dir).where("grain = 'day'")
    exact_active_users = Counter(day for day, _ in user_counts)
    estimates = {
        timestamp_at(start).date(): users
        for _, start, _, users in collect_sorted(daily_df)
    }
    assert estimates == pytest.approx(exact_active_users, rel=0.03, abs=1)
