"""Tests for the streaming jobs. The malformed payloads in this module are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tallyweir.filesystem import FileSystem
from tallyweir.jobs.dashboard import build_dashboard_from_samples
from tallyweir.sinks.table import Load
from tallyweir.sources.tables import (
    BRIDGE_REQUESTS,
    INPUT_RECORDS,
    METRIC_SAMPLES,
    RUN_STATUSES,
    RUN_SUBMISSIONS,
    TOPIC_MESSAGES,
)
from tallyweir.streaming import activity, alerts
from tallyweir.streaming.dashboard import LiveDashboard
from tallyweir.streaming.deployments import Deployment
from tallyweir.streaming.publishing import read_publications, read_published_lines
from tallyweir.streaming.routing import MonitoredRouting, OutcomeCounters, route_stream
from tallyweir.streaming.runner import RunMode, StreamSettings
from tallyweir.streaming.totals import BridgeTotalsJob, TotalsJob
from tests.support import (
    HOUR_S,
    timestamp_at,
    make_payload,
    make_messages,
    collect_sorted,
    status,
)

STREAM_TIMEOUT = timedelta(minutes=3)


class Outage(Exception):
    pass


def break_off(*_):
    raise Outage


def read_published_totals(spark, output_dir: str) -> list[int]:
    return [
        json.loads(line)["total"]
        for (line,) in collect_sorted(read_published_lines(spark, output_dir))
    ]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(tmp_path):
    def build(mode: RunMode, delay_s: float = 0) -> StreamSettings:
        checkpoint = str(tmp_path / "checkpoint")
        return StreamSettings(
            checkpoint, mode, timedelta(seconds=delay_s), timedelta(seconds=0.2)
        )

    return build


def test_window_is_published_once_on_close(spark, inbox, output, settings):
    topic = inbox(TOPIC_MESSAGES)

    def run_and_collect(mode: RunMode) -> list[str]:
        TotalsJob(spark, output).run(topic.stream(), settings(mode))
        return [line for (line,) in collect_sorted(read_published_lines(spark, output))]

    topic.deliver(
        make_messages(
            (1, make_payload("ada", 2)), (2, b'{"user":"ada","counter":"2"}'), (2, b"{")
        )
    )
    assert run_and_collect(RunMode.CATCH_UP) == []
    next_batch = [
        (3, make_payload("ada", 2)),
        (4, make_payload("ada", 2)),
        (5, make_payload("ada", 1)),
    ]
    topic.deliver(make_messages(*next_batch, first_offset=3))
    assert run_and_collect(RunMode.CATCH_UP) == ['{"user":"ada","total":8}']
    for _ in range(2):
        assert run_and_collect(RunMode.DRAIN) == [
            '{"user":"ada","total":1}',
            '{"user":"ada","total":8}',
        ]
    skipped_df = TotalsJob(spark, output).skipped()
    assert collect_sorted(
        skipped_df, "offset_no", "arrived_ts", "payload", "reason"
    ) == [(2, 2, b"{", "malformed")]


def test_late_row_emits_correction_for_published_window(spark, inbox, output, settings):
    topic = inbox(TOPIC_MESSAGES)
    for arrived_ts in (20, 11, 60, 12):
        topic.deliver(make_messages((arrived_ts, make_payload("ada", arrived_ts))))
        job = TotalsJob(spark, output)
        job.run(topic.stream(), settings(RunMode.CATCH_UP, delay_s=10))
    assert collect_sorted(job.totals(), "window_start", "total") == [
        (10, 23),
        (20, 20),
        (60, 60),
    ]
    assert read_published_totals(spark, output) == [11, 20]
    assert collect_sorted(read_published_lines(spark, output, "corrections")) == [
        ('{"window_start":"2025-01-06T00:00:10.000Z","user":"ada","total":23}',)
    ]


def test_backlog_is_drained_in_bounded_stateless_batches(
    spark, inbox, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    job = TotalsJob(spark, output)
    for arrived_ts in (HOUR_S, 0, 2 * HOUR_S, 1):
        topic.deliver(make_messages((arrived_ts, make_payload("ada", 1))))
    query = job.run(topic.stream(files_per_batch=1), settings(RunMode.DRAIN))
    assert [
        (progress.numInputRows, progress.stateOperators)
        for progress in query.recentProgress
    ] == [(1, [])] * 4
    assert collect_sorted(
        job.published(), "window_start", "total", "is_correction"
    ) == [
        (0, 2, False),
        (HOUR_S, 1, False),
        (2 * HOUR_S, 1, False),
    ]


def test_interrupted_publication_completes_exactly_once(
    spark, inbox, output, settings, monkeypatch
):
    topic = inbox(TOPIC_MESSAGES)
    topic.deliver(make_messages((0, make_payload("ada", 8))))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(FileSystem, "move", break_off)
        TotalsJob(spark, output).run(topic.stream(), settings(RunMode.DRAIN))
    for _ in range(2):
        TotalsJob(spark, output).run(topic.stream(), settings(RunMode.DRAIN))
        assert collect_sorted(read_published_lines(spark, output)) == [
            ('{"user":"ada","total":8}',)
        ]


def test_wall_clock_windows_use_processing_time_and_publish_while_idle(
    spark, inbox, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    job = TotalsJob(spark, output, window=timedelta(seconds=1))
    query = job.run(topic.stream(), settings(RunMode.LIVE), wall_clock=True)
    try:
        for batch_count, counter in enumerate((1, 10), 1):
            topic.deliver(
                make_messages(
                    (0, make_payload("a", counter)),
                    (HOUR_S, make_payload("a", counter)),
                )
            )
            job.publisher.await_silence(query, STREAM_TIMEOUT)
            assert read_published_lines(spark, output).count() == batch_count
    finally:
        query.stop()
    (first_start, first_total), (second_start, second_total) = collect_sorted(
        job.published(), "window_start", "total"
    )
    assert (first_total, second_total) == (2, 20) and first_start < second_start


def test_waiting_for_idle_stream_times_out(spark, inbox, output, settings):
    topic = inbox(TOPIC_MESSAGES)
    job = TotalsJob(spark, output, window=timedelta(days=3650))
    topic.deliver(make_messages((0, make_payload("a", 1))))
    query = job.run(topic.stream(), settings(RunMode.LIVE), wall_clock=True)
    try:
        with pytest.raises(TimeoutError):
            job.publisher.await_silence(query, timedelta(seconds=3))
    finally:
        query.stop()


def test_live_deployment_publishes_messages_received_after_start(
    spark, inbox, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    [query] = Deployment(output).start(topic.stream(), settings(RunMode.LIVE))
    try:
        topic.deliver(
            make_messages((0, make_payload("ada", 8)), (5, make_payload("ada", 1)))
        )
        query.processAllAvailable()
        assert collect_sorted(read_published_lines(spark, output)) == [
            ('{"user":"ada","total":8}',)
        ]
    finally:
        query.stop()


def test_new_deployment_skips_backlog_and_appends_to_same_output(
    spark, inbox, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    topic.deliver(
        make_messages((1, make_payload("ada", 1)), (6, make_payload("ada", 2)))
    )
    Deployment(output, 1).start(topic.stream(), settings(RunMode.CATCH_UP))
    topic.deliver(
        make_messages(
            (7, make_payload("ada", 4)), (8, make_payload("ada", 8)), first_offset=2
        )
    )
    Deployment(output, 2, not_before=timestamp_at(8)).start(
        topic.stream(), settings(RunMode.DRAIN)
    )
    assert collect_sorted(
        read_publications(spark, output), "deployment_no", "window_start", "total"
    ) == [
        (1, 0, 1),
        (2, 5, 8),
    ]
    assert read_published_totals(spark, output) == [1, 8]


def test_quarantine_replay_updates_totals_between_stream_runs(
    spark, inbox, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    batches = [
        [b'{"User":"ada","counter":2}', b"{"],
        [make_payload("ada", 4), b'{"USER":"bob"}'],
    ]
    for batch_id, payloads in enumerate(batches):
        topic.deliver(
            make_messages(
                *[(0, payload) for payload in payloads], first_offset=2 * batch_id
            )
        )
        job = TotalsJob(spark, output)
        job.run(topic.stream(), settings(RunMode.CATCH_UP))
        job.store.replay()
    assert collect_sorted(
        job.store.quarantine_report(), "offset_no", "replay_no", "window_total"
    ) == [
        (0, 1, 6),
        (1, None, None),
        (3, 2, 0),
    ]


def test_bridge_job_reports_skipped_records(spark, inbox, output, settings):
    body = (
        '{"records":[{"value":{"user":"ada","counter":"2"}},{"value":{"counter":1}}]}'
    )
    requests = inbox(BRIDGE_REQUESTS)
    job = BridgeTotalsJob(spark, output)
    request_rows = [
        (1, 0, "counters", body),
        (2, 0, "counters", "{"),
        (3, 0, "other", "{"),
    ]
    for copies in (2, 1):
        requests.deliver(request_rows * copies)
    job.run(requests.stream(files_per_batch=1), settings(RunMode.DRAIN))
    assert collect_sorted(job.totals()) == [(0, "ada", 2, 1, 1)]
    assert collect_sorted(job.skipped()) == [
        (0, 1, 1, "null_key", '{"counter":1}'),
        (0, 2, None, "malformed", "{"),
    ]


def test_late_and_future_dated_events_are_quarantined(spark, inbox, output, settings):
    timestamps = [(64.999, 0), (65, 0), (0, 60), (0, 60.001)]
    topic = inbox(TOPIC_MESSAGES)
    job = activity.EventTimeTotals(spark, output)
    topic.deliver(
        [
            (offset, 0, *pair, None, make_payload("a", 2**offset))
            for offset, pair in enumerate(timestamps)
        ]
    )
    job.run(topic.stream(), settings(RunMode.DRAIN))
    assert collect_sorted(job.results.read(), "window_start", "total") == [
        (0, 1),
        (60, 4),
    ]
    assert collect_sorted(job.set_aside.read(), "offset_no", "counter", "label") == [
        (1, 2, "late"),
        (3, 8, "ahead"),
    ]


GROWING_STATE_OPERATIONS = {
    OutcomeCounters: (INPUT_RECORDS, lambda n: (n, f"run-{n}", 0, n, "text")),
    activity.RunningTotals: (
        TOPIC_MESSAGES,
        lambda n: (n, 0, n, None, None, make_payload(f"u{n}", n)),
    ),
    alerts.ErrorAlerts: (
        METRIC_SAMPLES,
        lambda n: ("error_counter", "east", f"r{n}", 0, n, n),
    ),
}


@pytest.mark.parametrize("job", GROWING_STATE_OPERATIONS)
def test_bytes_written_per_batch_do_not_grow_with_table_size(
    spark, inbox, output, settings, job
):
    (source, make_row), bytes_written, seen_files, ids = (
        GROWING_STATE_OPERATIONS[job],
        [],
        set(),
        iter(range(10**6)),
    )
    source_inbox = inbox(source)
    for batch_size in (2000, 200, 40_000, 200):
        source_inbox.deliver([make_row(next(ids)) for _ in range(batch_size)])
        job(spark, output).run(source_inbox.stream(), settings(RunMode.CATCH_UP))
        files = set(Path(output).rglob("*.parquet"))
        bytes_written.append(sum(path.stat().st_size for path in files - seen_files))
        seen_files = files
    assert (
        bytes_written[2] > 10 * bytes_written[1]
        and bytes_written[3] < 1.5 * bytes_written[1]
    )


def test_serving_table_stores_lifetime_total_per_user(spark, inbox, output, settings):
    topic = inbox(TOPIC_MESSAGES)
    batches = [
        [(0, make_payload("a", 1)), (0, make_payload("b", 2))],
        [(5, make_payload("a", 4))],
    ]
    for batch, expected_totals in zip(batches, ([1, 2], [5, 2])):
        topic.deliver(make_messages(*batch))
        job = activity.RunningTotals(spark, output)
        job.run(topic.stream(), settings(RunMode.CATCH_UP))
        assert collect_sorted(job.serving.read(), "user_name", "total") == list(
            zip("ab", expected_totals)
        )


def test_deduplicates_retries_by_payload_key_and_send_time(
    spark, inbox, output, settings
):
    sends = [
        (0, "k"),
        (0, "k"),
        (0, None),
        (0, None),
        (0, ""),
        (1, "k"),
        (None, "k"),
        (None, "k"),
    ]
    topic = inbox(TOPIC_MESSAGES)
    job = activity.DeduplicatedTotals(spark, output)
    topic.deliver(
        [
            (offset, 0, 2, *send, make_payload("a", 1))
            for offset, send in enumerate(sends)
        ]
    )
    job.run(topic.stream(), settings(RunMode.DRAIN))
    assert collect_sorted(job.results.read(), "events", "retries") == [(6, 2)]


def test_stalled_partition_is_reported_before_it_recovers(
    spark, inbox, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    job = alerts.StalledPartitions(spark, output)
    topic.deliver(
        [(0, *arrival, None, None, None) for arrival in [(0, 0), (1, 1), (1, 1801)]]
    )
    job.run(topic.stream(), settings(RunMode.CATCH_UP))
    assert collect_sorted(job.results.read()) == [(0, 0, None, 1801)]
    topic.deliver([(1, 0, 1900, None, None, None)])
    job.run(topic.stream(), settings(RunMode.CATCH_UP))
    assert collect_sorted(job.results.read()) == [(0, 0, 1900, 1900)]


def test_late_sample_corrects_subsequent_alert(spark, inbox, output, settings):
    samples = inbox(METRIC_SAMPLES)
    job = alerts.ErrorAlerts(spark, output)
    for batch in ([(0, 1), (20, 5), (30, 6)], [(10, 5), (0, 1)], [(40, 2)]):
        samples.deliver(
            [("error_counter", "east", None, None, *sample) for sample in batch]
        )
    job.run(samples.stream(files_per_batch=1), settings(RunMode.DRAIN))
    assert collect_sorted(
        job.results.read(), "sample_ts", "new_errors", "after_reset"
    ) == [
        (0, 1, False),
        (10, 4, False),
        (30, 1, False),
        (40, 2, True),
    ]


def test_incremental_dashboard_refreshes_match_full_rebuild(
    spark, awkward_dir, output, tmp_path
):
    samples_df = METRIC_SAMPLES.load(spark, awkward_dir)
    split_dfs = [
        samples_df.where(f"pmod(xxhash64(sample_ts), 2) = {bucket}")
        for bucket in (0, 1)
    ]
    LiveDashboard(spark, output).refresh(split_dfs[0], Load("test", 1))
    failing_dashboard = LiveDashboard(spark, output)
    failing_dashboard._gauge.revise = break_off
    with pytest.raises(Outage):
        failing_dashboard.refresh(split_dfs[1], Load("test", 2))
    dashboard = LiveDashboard(spark, output)
    dashboard.refresh(split_dfs[1], Load("test", 2))
    dashboard.refresh(split_dfs[0], Load("test", 3))

    expected_panels = build_dashboard_from_samples(samples_df, str(tmp_path / "whole"))
    for actual_df, expected_df in zip(dashboard.panels(), expected_panels):
        assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
            expected_df
        )
    assert collect_sorted(dashboard.changes().select("refresh_no").distinct()) == [
        (1,),
        (2,),
    ]


def test_routing_stream_updates_dashboard_and_recovers_from_crash(
    spark, inbox, table, output, settings
):
    records = inbox(INPUT_RECORDS)
    submissions_df = table(RUN_SUBMISSIONS, [("run", "r", "east", 0, *[None] * 4)])
    records.deliver([(0, "run", 0, 7, "good"), (1, "unknown", 0, 200, None)])
    failing_job = MonitoredRouting(spark, output)
    failing_job.samples.add = break_off
    with pytest.raises(Exception, match="Outage"):
        failing_job.run(records.stream(), submissions_df, settings(RunMode.CATCH_UP))
    records.deliver([(2, "run", 0, 1, "INVALID")])
    job = MonitoredRouting(spark, output)
    job.run(records.stream(), submissions_df, settings(RunMode.CATCH_UP))

    assert job.lines().count() == job.audit().count() == 3
    panel_rows = collect_sorted(job.panel())
    assert panel_rows[0] == (None, 200, 0, 1, 1, 0, 1)
    assert panel_rows[13:16] == [
        ("east", 5, 0, 1, 1, 0, 1),
        ("east", 10, 1, 1, 1, 1, 0),
        ("east", 15, 1, 1, 1, 0, 0),
    ]
    assert panel_rows[-1][:2] == ("east", 65)


@pytest.mark.parametrize(
    "first", [RUN_SUBMISSIONS, RUN_STATUSES], ids=lambda table: table.name
)
def test_start_delays_are_correct_when_either_stream_lags(
    spark, inbox, output, settings, first
):
    run_times = {
        "prompt": (0, 120),
        "slow": (0, 120.001),
        "newest": (HOUR_S, HOUR_S + 1),
    }
    rows = {
        RUN_SUBMISSIONS: [
            (job_id, "r", "east", times[0], *[None] * 4)
            for job_id, times in run_times.items()
        ],
        RUN_STATUSES: [
            status(1, job_id, times[1], "RUNNING")
            for job_id, times in run_times.items()
        ],
    }
    inboxes = {source: inbox(source) for source in rows}
    job = alerts.RunStartDelays(spark, output)
    for mode, source in zip(
        (RunMode.CATCH_UP, RunMode.DRAIN), sorted(rows, key=lambda src: src != first)
    ):
        inboxes[source].deliver(rows[source])
        job.run(
            *[source_inbox.stream() for source_inbox in inboxes.values()],
            settings(mode),
        )
    assert collect_sorted(job.results.read(), "job_id", "delay_ms", "overdue") == [
        ("newest", 1000, False),
        ("prompt", 120_000, False),
        ("slow", None, True),
    ]
