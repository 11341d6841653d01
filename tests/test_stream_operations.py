"""Operational streaming tests: lost checkpoints, consumer groups, backlogs, metrics and keyed state.

The malformed payloads in this module are synthetic.
"""

import shutil
import time
import tracemalloc
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from tallyweir.functions.time import SECOND, to_micros
from tallyweir.operators.dashboard import compute_totals_at
from tallyweir.operators.partitions import consumer_lag
from tallyweir.operators.series import compute_sample_deltas
from tallyweir.sources.tables import (
    CONSUMER_COMMITS,
    INPUT_RECORDS,
    METRIC_SAMPLES,
    RUN_SUBMISSIONS,
    TOPIC_MESSAGES,
)
from tallyweir.streaming import timelines
from tallyweir.streaming.activity import RunningTotals
from tallyweir.streaming.alerts import ErrorAlerts
from tallyweir.streaming.deployments import Deployment
from tallyweir.streaming.monitor import StreamMonitor
from tallyweir.streaming.ownership import CheckpointMismatch
from tallyweir.streaming.routing import MonitoredRouting, OutcomeCounters, route_stream
from tallyweir.streaming.runner import RunMode, StreamSettings, for_each_period
from tallyweir.streaming.totals import TotalsJob
from tests.support import make_payload, make_messages, get_physical_plan, collect_sorted
from tests.test_streaming import STREAM_TIMEOUT, break_off


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(tmp_path):
    def build(
        mode: RunMode = RunMode.DRAIN, checkpoint_name: str = "checkpoint"
    ) -> StreamSettings:
        return StreamSettings(
            str(tmp_path / checkpoint_name), mode, timedelta(0), timedelta(seconds=0.1)
        )

    return build


def make_message(
    partition: int, offset: int, arrived_ts: float, payload: bytes | None
) -> tuple:
    return offset, partition, arrived_ts, None, None, payload


def test_batch_is_staged_and_time_span_computed_in_one_spark_job(
    spark, inbox, output, settings
):
    topic, spans = inbox(TOPIC_MESSAGES), []
    for arrival_times in ([9, 2.5, 4], [], [7], [-1]):
        topic.deliver(
            [
                make_message(0, offset, ts, None)
                for offset, ts in enumerate(arrival_times)
            ]
        )
    stream_df = topic.stream(files_per_batch=1).where("second(arrived_ts) <> 7")
    query = for_each_period(
        stream_df, output, settings(), lambda batch_df, load, span: spans.append(span)
    )

    origin = min(spans).first + to_micros(SECOND)
    span_seconds = [
        [(bound - origin) / to_micros(SECOND) for bound in span]
        for span in sorted(spans)
    ]
    assert span_seconds == [[-1, -1], [2.5, 9]]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 4


@pytest.mark.parametrize("job", ["totals", "files"])
def test_job_fails_to_start_after_checkpoint_is_deleted(
    spark, inbox, output, settings, job
):
    def run_job():
        if job == "totals":
            return TotalsJob(spark, output).run(source.stream(), settings())
        return route_stream(source.stream(), output, settings())

    source = inbox(TOPIC_MESSAGES if job == "totals" else INPUT_RECORDS)
    source.deliver(
        make_messages((0, make_payload("a", 1)))
        if job == "totals"
        else [(0, "run", 0, 0, "good")]
    )
    run_job()
    shutil.rmtree(settings().checkpoint)
    for _ in range(2):
        with pytest.raises(CheckpointMismatch):
            run_job()


def test_consumer_group_starts_at_latest_offsets_and_resumes_from_commits(
    spark, inbox, output, settings
):
    def start_deployment() -> None:
        deployment.start(
            topic.stream(), settings(), TOPIC_MESSAGES.read(spark, str(topic.folder))
        )

    topic = inbox(TOPIC_MESSAGES)
    deployment = Deployment(output, group="totals")
    topic.deliver(
        [
            make_message(0, 7, 50, make_payload("backlog", 1)),
            make_message(1, 3, 40, None),
        ]
    )
    start_deployment()
    # A message's offset, not its timestamp, determines whether it is backlog.
    topic.deliver(
        [
            make_message(0, 9, 10, make_payload("a", 2)),
            make_message(1, 2, 60, make_payload("backlog", 1)),
        ]
    )
    topic.deliver(
        [make_message(0, 10, 55, b"{"), make_message(2, 0, 70, make_payload("b", 4))]
    )
    start_deployment()

    job = deployment.job(spark)
    assert collect_sorted(job.published(), "user_name", "total") == [("a", 2), ("b", 4)]
    assert collect_sorted(job.group.commits()) == [
        (0, "totals", 50, 8, 0, 0, 0),
        (0, "totals", 70, 11, 2, 2, 2),
        (1, "totals", 50, 4, 0, 0, 0),
        (1, "totals", 70, 4, 2, 0, 0),
        (2, "totals", 70, 1, 2, 1, 4),
    ]
    commits_df = job.group.commits().to(
        spark.createDataFrame([], CONSUMER_COMMITS.schema).schema
    )
    lag_df = consumer_lag(commits_df, TOPIC_MESSAGES.read(spark, str(topic.folder)))
    assert collect_sorted(
        lag_df.where("lag_offsets > 0"), "partition_no", "lag_offsets"
    ) == [(0, 2)]


def test_failed_write_commits_no_offsets_and_next_deployment_resumes_from_last_commit(
    spark, inbox, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    first_job = TotalsJob(spark, output, group="totals")
    topic.deliver(make_messages((0, make_payload("a", 1))))
    first_job.run(topic.stream(), settings())
    topic.deliver(make_messages((10, make_payload("a", 2)), first_offset=1))
    first_job.store.add = break_off
    with pytest.raises(StreamingQueryException):
        first_job.run(topic.stream(), settings())
    assert collect_sorted(first_job.group.position(), "next_offset") == [(1,)]

    second_job = TotalsJob(spark, output, deployment=2, group="totals")
    second_job.group.start_at(first_job.group.position())
    second_job.run(topic.stream(), settings())
    assert collect_sorted(second_job.published(), "deployment_no", "total") == [
        (1, 1),
        (2, 2),
    ]


def test_byte_limit_spreads_backlog_across_windows(spark, inbox, output, settings):
    topic = inbox(TOPIC_MESSAGES)
    job = TotalsJob(spark, output, window=SECOND)
    for _ in range(6):
        topic.deliver(make_messages(*[(0, make_payload("a", 1))] * 50))
    two_and_a_half_files_bytes = (
        sum(path.stat().st_size for path in topic.folder.iterdir()) * 5 // 12
    )
    stream_df = TOPIC_MESSAGES.read_stream(
        spark, str(topic.folder), 256, two_and_a_half_files_bytes
    )
    query = job.run(
        stream_df, replace(settings(RunMode.LIVE), trigger=SECOND), wall_clock=True
    )
    try:
        job.publisher.await_silence(query, STREAM_TIMEOUT)
    finally:
        query.stop()
    assert (
        collect_sorted(job.published(), "total", "is_correction") == [(100, False)] * 3
    )


def test_monitor_samples_metrics_while_idle_and_after_failure(
    spark, inbox, tmp_path, output, settings
):
    topic = inbox(TOPIC_MESSAGES)
    records = inbox(INPUT_RECORDS)
    job = TotalsJob(spark, output)
    named_settings = replace(settings(RunMode.LIVE), name="totals")
    topic.deliver(
        make_messages((0, make_payload("a", 1)), (0, make_payload("a", 1)), (0, b"{"))
    )
    with StreamMonitor(spark, str(tmp_path / "samples"), "east", SECOND / 4) as monitor:
        query = job.run(topic.stream(), named_settings)
        unnamed_query = route_stream(
            records.stream(), f"{output}/lines", settings(RunMode.LIVE, "other")
        )
        query.processAllAvailable()
        sample_times = [monitor.settle(query)]
        unnamed_query.stop()
        time.sleep(1.5)
        sample_times.append(monitor.sample())

        job.store.add = break_off
        topic.deliver(make_messages((9, make_payload("a", 1)), first_offset=3))
        with pytest.raises(StreamingQueryException):
            query.awaitTermination(STREAM_TIMEOUT.total_seconds())
        sample_times.append(monitor.settle(query))
        TotalsJob(spark, output).run(
            topic.stream(), replace(named_settings, mode=RunMode.DRAIN)
        )

    samples_df = monitor.samples()
    totals = collect_sorted(
        compute_totals_at(samples_df, sample_times).drop("erring_series")
    )
    assert [row[1:] for row in totals] == [(1, 2, 1), (1, 2, 1), (None, None, 0)]
    assert (
        samples_df.where(samples_df.sample_ts.between(*sample_times[:2])).count()
        >= 4 * 3
    )
    run_totals_df = (
        samples_df.where("metric = 'success_counter'")
        .groupBy("job_id")
        .max("sample_value")
    )
    assert collect_sorted(run_totals_df.drop("job_id")) == [(1,), (2,)]
    assert samples_df.where("sample_value IS NULL").count() == 2 * 2 + 1


def test_late_rows_update_totals_across_state_pages(
    spark, inbox, output, settings, monkeypatch
):
    for limit_name in (
        "_ENTRIES_PER_PAGE",
        "_ROWS_COMBINED_AT_ONCE",
        "_CHANGES_PER_ROW",
    ):
        monkeypatch.setattr(timelines, limit_name, 3)
    rng = Random(0)
    topic = inbox(TOPIC_MESSAGES)
    totals = Counter()
    for windows in (range(20, 60), range(59, 70), range(40, 45), range(70)):
        events = [(5 * rng.choice(windows), rng.randrange(-9, 9)) for _ in range(40)]
        topic.deliver(
            make_messages(*[(ts, make_payload("a", counter)) for ts, counter in events])
        )
        for ts, counter in events:
            totals[ts] += counter
    job = RunningTotals(spark, output)
    job.run(topic.stream(files_per_batch=1), settings())
    window_starts, window_totals = zip(*sorted(totals.items()))
    actual = collect_sorted(
        job.history.read(), "window_start", "total", "running_total"
    )
    assert actual == list(zip(window_starts, window_totals, accumulate(window_totals)))
    assert collect_sorted(job.serving.read()) == [("a", sum(window_totals), 160)]


def test_keys_in_same_shard_have_independent_timelines(
    spark, inbox, output, settings, monkeypatch
):
    for limit_name in (
        "_SHARDS",
        "_ENTRIES_PER_PAGE",
        "_ROWS_COMBINED_AT_ONCE",
        "_CHANGES_PER_ROW",
    ):
        monkeypatch.setattr(timelines, limit_name, 2)
    monkeypatch.setattr(timelines, "_HEADS_PER_GROUP", 2)
    rng = Random(1)
    topic = inbox(TOPIC_MESSAGES)
    totals = Counter()
    for users, windows in (
        ("abcd", range(9, 20)),
        ("cdefg", range(19, 30)),
        ("aceh", range(30)),
    ):
        events = [
            (rng.choice(users), 5 * rng.choice(windows), rng.randrange(-9, 9))
            for _ in range(60)
        ]
        topic.deliver(
            make_messages(
                *[(ts, make_payload(user, value)) for user, ts, value in events]
            )
        )
        for user, ts, value in events:
            totals[user, ts] += value
    job = RunningTotals(spark, output)
    job.run(topic.stream(files_per_batch=1), settings())
    expected, running_totals = [], Counter()
    for (user, ts), total in sorted(totals.items()):
        running_totals[user] += total
        expected.append((user, ts, total, running_totals[user]))
    columns = "user_name", "window_start", "total", "running_total"
    assert collect_sorted(job.history.read(), *columns) == expected


def test_pre_aggregation_memory_does_not_grow_with_input_size():
    def measure_peak_memory(num_batches: int) -> int:
        id_arrays = (
            np.arange(10_000 * n, 10_000 * (n + 1)) for n in range(num_batches)
        )
        batches = (
            pa.record_batch(
                {
                    "key": (ids % 100).astype(str),
                    "time": ids,
                    "events": np.ones_like(ids),
                }
            )
            for ids in id_arrays
        )
        tracemalloc.start()
        try:
            event_count = sum(
                np.frombuffer(entries, np.int64)[1::2].sum()
                for packed_batch in timelines._pre_aggregate_batches(batches, np.add)
                for entries in packed_batch["entries"].to_pylist()
            )
            assert event_count == 10_000 * num_batches
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_peak = measure_peak_memory(20)
    assert measure_peak_memory(200) < 1.2 * baseline_peak


def test_state_access_is_batched_across_keys_and_bounded_for_single_key():
    access_sizes = []

    class FakeMapState(dict):
        def getValue(self, key):
            access_sizes.append(len(repr(self.get(key))))
            return self.get(key)

        def updateValue(self, key, value):
            access_sizes.append(len(repr(value)))
            self[key] = value

    def process_batch(keys, ts: int) -> list[int]:
        access_sizes.clear()
        rows = [
            Row(key=str(key), entries=np.int64([ts, key]).tobytes()) for key in keys
        ]
        return [
            row.numbers[1] for row in processor.handleInputRows((0,), iter(rows), None)
        ]

    processor = timelines._TimelineProcessor(2, np.add)
    processor.init(SimpleNamespace(getMapState=lambda *args: FakeMapState()))
    for batch_id, num_keys in enumerate((100, 1000, 10_000)):
        expected = [
            key * (batch_id + 1 - (key >= 100) - (key >= 1000))
            for key in range(num_keys)
        ]
        assert process_batch(range(num_keys), batch_id) == expected
        assert len(access_sizes) < num_keys / 20
    assert process_batch([7], 3) == [28]
    assert len(access_sizes) <= 4 and sum(access_sizes) < 20_000


def test_intervals_with_zero_net_weight_produce_no_samples(table):
    schema = (
        "job_id string, task_id bigint, first_tick timestamp, weight bigint, "
        "tick timestamp, success_counter bigint, error_counter bigint, "
        "previous_tick timestamp, previous_success_counter bigint, previous_error_counter bigint"
    )
    entries = [(5 * n, n + 1, 0) for n in range(10)]
    rows = [
        ("run", 0, 0, 1, *curr, *prev)
        for curr, prev in zip(entries, [(None,) * 3, *entries])
    ]
    deltas_df = compute_sample_deltas(table(schema, rows)).where(
        "metric = 'success_counter'"
    )
    expected = [(5 * n, min(n + 1, 10), 1) for n in range(13)]
    assert collect_sorted(deltas_df, "sample_ts", "sample_value", "weight") == [
        *expected,
        (65, None, 1),
    ]


def test_panel_shuffles_stored_samples_once(spark, inbox, table, output, settings):
    records = inbox(INPUT_RECORDS)
    job = MonitoredRouting(spark, output)
    # The second record moves the task's end time earlier.
    for record in ((0, "run", 0, 30, "good"), (1, "run", 0, 0, "good")):
        records.deliver([record])
    job.run(records.stream(files_per_batch=1), table(RUN_SUBMISSIONS, []), settings())
    panel_df = job.panel()
    assert get_physical_plan(panel_df).count("Exchange hashpartitioning(metric") == 1
    expected = [(ts, 1 + (ts >= 30)) for ts in range(0, 65, 5)]
    assert collect_sorted(panel_df, "step_ts", "success_total") == expected


KEYED_OPERATIONS = {
    RunningTotals: (
        TOPIC_MESSAGES,
        lambda key, n, value: make_message(0, n, 5 * n, make_payload(key, value)),
    ),
    ErrorAlerts: (
        METRIC_SAMPLES,
        lambda key, *sample: ("error_counter", "east", key, 0, *sample),
    ),
}


@pytest.mark.parametrize("job", KEYED_OPERATIONS)
def test_bytes_read_per_batch_do_not_grow_with_history(
    spark, inbox, output, settings, job
):
    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def measure_bytes_read(keys: range, time_steps: range) -> int:
        bytes_before = get_total_bytes_read()
        source_inbox.deliver(
            [
                make_row(f"k{key}", n, rng.randrange(10**9))
                for key in keys
                for n in time_steps
            ]
        )
        query.processAllAvailable()
        return get_total_bytes_read() - bytes_before

    # Disable vectored reads, which Hadoop's file system statistics do not count.
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    (source, make_row), source_inbox, rng = (
        KEYED_OPERATIONS[job],
        inbox(KEYED_OPERATIONS[job][0]),
        Random(0),
    )
    stream_df = source.read_stream(session, str(source_inbox.folder))
    query = job(session, output).run(stream_df, settings(RunMode.LIVE))
    try:
        measure_bytes_read(range(20), range(1, 100))
        # One of the two rows per key is late and predates the key's entire history.
        baseline_bytes = measure_bytes_read(range(3), range(0, 101, 100))
        bulk_load_bytes = measure_bytes_read(range(20, 400), range(1, 100))
        after_load_bytes = measure_bytes_read(range(3, 6), range(0, 101, 100))
        last_progress = [
            progress for progress in query.recentProgress if progress.numInputRows
        ][-1]
    finally:
        query.stop()
    assert (
        bulk_load_bytes > 10 * baseline_bytes
        and after_load_bytes < 1.3 * baseline_bytes
    )
    assert last_progress.stateOperators[0].numRowsUpdated <= 3 * 4
