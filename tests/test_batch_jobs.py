"""Test that the batch jobs that maintain tables are idempotent and recover from partial failures."""

from datetime import timedelta

import pytest

from tallyweir.jobs.daily_totals import DailyTotals
from tallyweir.jobs.event_store import EventStore
from tallyweir.jobs.replay import CorrectableTotals
from tallyweir.jobs.retention import TopicArchive
from tallyweir.jobs.run_table import RunTable
from tallyweir.sources.tables import RUN_STATUSES, TOPIC_MESSAGES
from tests.support import (
    DAY_S,
    timestamp_at,
    make_payload,
    make_messages,
    collect_sorted,
    status,
)


class Outage(Exception):
    pass


def break_off(*_):
    raise Outage


def test_next_load_recovers_from_failure_between_table_writes(spark, table, tmp_path):
    rows = make_messages(
        (0, make_payload("a", 1)),
        (0, make_payload("a", 1)),
        (1, b"{"),
        (DAY_S, make_payload("b", 5)),
    )
    failing_store = EventStore(spark, str(tmp_path))
    failing_store.quarantine.append = break_off
    with pytest.raises(Outage):
        failing_store.load(table(TOPIC_MESSAGES, rows[:3]))

    store = EventStore(spark, str(tmp_path))
    store.load(table(TOPIC_MESSAGES, rows * 2))
    store.load(table(TOPIC_MESSAGES, rows))
    summary = collect_sorted(store.summary(), "events", "quarantined", "counter_sum")
    assert summary == [(1, 0, 5), (2, 1, 2)]
    assert collect_sorted(store.quarantine.read(), "payload", "reason") == [
        (b"{", "malformed")
    ]


def test_daily_merge_applies_late_events_and_is_idempotent(spark, table, tmp_path):
    monday = [
        (0, 0, 10, 5, None, make_payload("a", 1)),
        (1, 0, 10, None, None, make_payload("b", 2)),
    ]
    tuesday = [
        (2, 0, DAY_S, 20, None, make_payload("a", 4)),
        (3, 0, DAY_S, None, None, make_payload("a", 8)),
    ]
    for batch in (monday, monday + tuesday, tuesday):
        DailyTotals(spark, str(tmp_path)).merge(table(TOPIC_MESSAGES, batch))

    first_day = timestamp_at(0).date()
    second_day = timestamp_at(DAY_S).date()
    assert collect_sorted(DailyTotals(spark, str(tmp_path)).read()) == [
        (first_day, "a", 5, 2, 2, second_day),
        (first_day, "b", 2, 1, 1, first_day),
        (second_day, "a", 8, 1, 1, second_day),
    ]


@pytest.mark.parametrize("repeats_the_morning", [True, False])
def test_daily_merge_completes_partially_loaded_day(
    spark, table, tmp_path, repeats_the_morning
):
    rows = make_messages(*[(i * DAY_S / 4, make_payload("a", 2**i)) for i in range(7)])
    morning_batch = rows[:2]
    next_batch = rows if repeats_the_morning else rows[2:]
    first_day = timestamp_at(0).date()
    second_day = timestamp_at(DAY_S).date()
    for batch, complete_through in [
        (morning_batch, None),
        (next_batch, None),
        (next_batch, None),
        (rows, second_day),
    ]:
        daily_totals = DailyTotals(spark, str(tmp_path))
        daily_totals.merge(table(TOPIC_MESSAGES, batch), complete_through)
        if batch is not morning_batch:
            assert collect_sorted(daily_totals.read()) == [
                (first_day, "a", 15, 4, 1, first_day),
                (second_day, "a", 112, 3, 1, second_day),
            ]
    assert daily_totals.table.read().count() == 2


def test_repair_corrects_each_discrepancy_once_after_failure(spark, table, tmp_path):
    rows = make_messages(
        *[(0, make_payload("big", 2**31 - 1))] * 2,
        (5, make_payload("lost", 0)),
        (5, make_payload("ok", 3))
    )
    published_rows = [(0, "big", -2, 2), (5, "ok", 3, 1)]
    schema = "window_start timestamp, user_name string, total bigint, events bigint"
    failing_job = CorrectableTotals(spark, str(tmp_path))
    failing_job.add_totals(table(schema, published_rows))
    failing_job.totals.add = break_off
    with pytest.raises(Outage):
        failing_job.repair(table(TOPIC_MESSAGES, rows))

    restarted_job = CorrectableTotals(spark, str(tmp_path))
    assert collect_sorted(
        restarted_job.repair(table(TOPIC_MESSAGES, rows)).drop("json_line")
    ) == [
        (0, "big", "wrong", -2, 2**32 - 2, 2),
        (5, "lost", "missing", None, 0, 1),
    ]
    assert restarted_job.repair(table(TOPIC_MESSAGES, rows)).isEmpty()
    assert collect_sorted(spark.read.text(str(tmp_path / "corrections"))) == [
        (
            '{"window_start":"2025-01-06T00:00:00.000Z","user":"big","total":4294967294}',
        ),
        ('{"window_start":"2025-01-06T00:00:05.000Z","user":"lost","total":0}',),
    ]


def test_replay_recovers_each_message_once_after_failure(spark, table, tmp_path):
    rows = make_messages(
        (0, make_payload("a", 1)),
        (1, b'{"User":"a","counter":2}'),
        (5, b'{"user":"a","counter":4,"app":"x"}'),
        (5, make_payload("untouched", 8)),
        (5, b'{"User":null}'),
    )
    failing_job = CorrectableTotals(spark, str(tmp_path))
    failing_job.load(table(TOPIC_MESSAGES, rows))
    failing_job.totals.add = break_off
    with pytest.raises(Outage):
        failing_job.replay()

    restarted_job = CorrectableTotals(spark, str(tmp_path))
    for _ in range(2):
        restarted_job.replay()
        assert collect_sorted(restarted_job.corrections()) == [
            (0, "a", 1, 1, 3),
            (5, "a", None, 1, 4),
        ]
    assert collect_sorted(
        restarted_job.totals.read().where("recovered = 0"), "total"
    ) == [(8,)]


def test_retention_keeps_message_at_cutoff_and_is_idempotent(spark, table, tmp_path):
    cutoff = DAY_S + 10
    rows = make_messages(
        (0, b"old"), (cutoff - 1e-6, None), (cutoff, b"x"), (cutoff + 2 * DAY_S, b"")
    )
    archive = TopicArchive(spark, str(tmp_path))
    archive.add(table(TOPIC_MESSAGES, rows))
    assert collect_sorted(archive.expire(timedelta(days=2))) == [(0, 2, 2, 3, 2)]
    assert collect_sorted(archive.expire(timedelta(days=2))) == [(0, 0, 2, 0, 2)]
    assert collect_sorted(archive.table.read()) == rows[2:]


def test_upsert_does_not_overwrite_newer_status(spark, table, tmp_path):
    newer = [status(5, "a", 0, "FINISHED", 0, 1)]
    older = [status(4, "a", 9, "RUNNING", 0, 0), status(6, "b", 9, "CREATED")]
    for batch in (newer, older, older):
        RunTable(spark, str(tmp_path)).upsert(table(RUN_STATUSES, batch))
    assert collect_sorted(RunTable(spark, str(tmp_path)).read(), "job_id", "state") == [
        ("a", "FINISHED"),
        ("b", "CREATED"),
    ]
