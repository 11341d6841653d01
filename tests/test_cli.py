import pyarrow.parquet as pq
import pytest

from tallyweir import cli
from tallyweir.jobs.daily_totals import DailyTotals
from tallyweir.jobs.event_store import EventStore
from tallyweir.jobs.replay import CorrectableTotals
from tallyweir.jobs.retention import TopicArchive
from tallyweir.jobs.run_table import RunTable
from tallyweir.plans import catalog
from tallyweir.sources.tables import (
    BRIDGE_REQUESTS,
    INPUT_RECORDS,
    METRIC_SAMPLES,
    RUN_STATUSES,
    TOPIC_MESSAGES,
)
from tallyweir.streaming.routing import ErrorsByRelease
from tests.support import (
    timestamp_at,
    make_payload,
    make_messages,
    collect_sorted,
    status,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_totals_reads_settings_from_environment(
    spark, run, inbox, monkeypatch, tmp_path
):
    topic = inbox(TOPIC_MESSAGES)
    arrivals = [(second, make_payload("ada", 2)) for second in (10, 20, 30, 59)]
    topic.deliver(make_messages((0, make_payload("backlog", 1)), *arrivals))
    env_vars = {
        "SOURCE_DIR": topic.folder,
        "OUTPUT_DIR": tmp_path / "output",
        "CHECKPOINT_DIR": tmp_path / "checkpoint",
        "DEPLOYMENT": 7,
        "WINDOW_SECONDS": 60,
        "FILES_PER_BATCH": 1,
        "NOT_BEFORE": timestamp_at(10).isoformat(),
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(name, str(value))
    run("totals", "--mode", "drain")
    published_df = spark.read.text(str(tmp_path / "output" / "json"))
    assert collect_sorted(published_df) == [('{"user":"ada","total":8}',)]


def test_totals_commits_consumer_group_offsets_and_emits_metrics(
    run, inbox, monkeypatch, tmp_path
):
    topic = inbox(TOPIC_MESSAGES)
    monkeypatch.setenv("SOURCE_DIR", str(topic.folder))
    monkeypatch.setenv("GROUP_ID", "counting")
    for name in ("OUTPUT_DIR", "CHECKPOINT_DIR", "METRICS_DIR"):
        monkeypatch.setenv(name, str(tmp_path / name))
    for first_offset in (0, 1000):
        topic.deliver(
            make_messages(
                *[(0, make_payload("ada", 2))] * 777, first_offset=first_offset
            )
        )
        run("totals", "--mode", "drain")
    topic.deliver(make_messages((0, None), (3, None), first_offset=6217))

    cli_args = ["--input", topic.folder, "--output", tmp_path / "OUTPUT_DIR"]
    assert "|1777|6219|4442|3000|" in run(
        "lag", *cli_args, "--group", "counting"
    ).replace(" ", "")
    counts_dir = tmp_path / "counts"
    cli_args = [
        "--input",
        tmp_path / "METRICS_DIR",
        "--output",
        counts_dir,
        "--step",
        0.001,
    ]
    run("range-query", "success_counter", "--where", "job_id=~totals-.*", *cli_args)
    assert max(pq.read_table(counts_dir)["total"].to_pylist()) == 777


def test_totals_reports_missing_settings(run, monkeypatch, capsys):
    for name in ("OUTPUT_DIR", "SOURCE_DIR", "TOPIC"):
        monkeypatch.delenv(name, raising=False)
    with pytest.raises(SystemExit):
        run("totals")
    assert "OUTPUT_DIR" in capsys.readouterr().err


def test_decode_uses_provided_schema(spark, run, inbox, tmp_path):
    topic = inbox(TOPIC_MESSAGES)
    topic.deliver(
        make_messages((0, b'{"to":{"id":1}}'), (0, b'{"to":{}}'), (0, b'{"to":'))
    )
    schema_args = ["--schema", "to struct<id: int>, n int", "--required", "to.id"]
    path_args = ["--input", topic.folder, "--output", tmp_path]
    assert "to.id" in run("decode", *path_args, *schema_args, "--defaults", '{"n": 5}')
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "records")), "record.*"
    ) == [({"id": 1}, 5)]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted(rejects_df, "position", "payload") == [
        (None, b'{"to":{}}'),
        (6, b'{"to":'),
    ]


def test_bridge_totals_aggregates_posted_records(spark, run, inbox, tmp_path):
    requests = inbox(BRIDGE_REQUESTS)
    body = '{"records":[{"value":{"user":"ada","counter":"2"}}]}'
    requests.deliver([(request_id, 0, "counters", body) for request_id in range(4)])
    path_args = [
        "--output",
        tmp_path / "totals",
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    run("bridge-totals", "--input", requests.folder, *path_args, "--mode", "drain")
    published_df = spark.read.text(str(tmp_path / "totals" / "json"))
    assert collect_sorted(published_df) == [('{"user":"ada","total":8}',)]


def test_stream_runs_job_by_name(spark, run, awkward_dir, tmp_path):
    path_args = [
        "--output",
        tmp_path / "counts",
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    run(
        "stream",
        "errors-by-release",
        "--data",
        awkward_dir,
        *path_args,
        "--mode",
        "drain"
    )
    counts_df = ErrorsByRelease(spark, str(tmp_path / "counts")).results.read()
    record_count = INPUT_RECORDS.load(spark, awkward_dir).count()
    assert collect_sorted(counts_df.selectExpr("sum(successes + errors)")) == [
        (record_count,)
    ]


TABLE_READERS = {
    "ingest": lambda *args: EventStore(*args).events.read().select("counter"),
    "merge-daily": lambda *args: DailyTotals(*args).read().select("total"),
    "upsert-runs": lambda *args: RunTable(*args).read().select("resource_version"),
    "replay --load 1": lambda *args: CorrectableTotals(*args)
    .totals.read()
    .select("total"),
    "repair": lambda *args: CorrectableTotals(*args).totals.read().select("total"),
    "archive --load 1": lambda *args: TopicArchive(*args)
    .table.read()
    .select("offset_no"),
}


@pytest.mark.parametrize("command", TABLE_READERS)
def test_load_commands_are_idempotent(spark, run, inbox, tmp_path, command):
    if command == "upsert-runs":
        source = inbox(RUN_STATUSES)
        rows = [status(3, "run", 0, "RUNNING")]
    else:
        source = inbox(TOPIC_MESSAGES)
        rows = make_messages((0, make_payload("ada", 3)), first_offset=3)
    source.deliver(rows)
    for _ in range(2):
        run(*command.split(), "--input", source.folder, "--table", tmp_path)
    assert collect_sorted(TABLE_READERS[command](spark, str(tmp_path))) == [(3,)]


def test_dashboard_accepts_range_step_and_lookback(spark, run, inbox, tmp_path):
    samples = inbox(METRIC_SAMPLES)
    samples.deliver([("error_counter", "east", "run", 0, 1, 4)])
    range_args = [
        "--start",
        "2025-01-06T00:00:15",
        "--end",
        timestamp_at(90).isoformat(),
    ]
    range_args += ["--step", 10, "--lookback", 30]
    assert "red" in run(
        "dashboard", "--input", samples.folder, "--output", tmp_path, *range_args
    )
    totals_df = spark.read.parquet(str(tmp_path / "totals"))
    assert collect_sorted(totals_df, "step_ts", "error_total") == [(20, 4), (30, 4)]


def test_live_dashboard_shows_only_recent_samples_after_refresh(run, inbox, tmp_path):
    samples = inbox(METRIC_SAMPLES)
    samples.deliver(
        [
            ("error_counter", "east", "run", 0, *sample)
            for sample in [(0, 444), (900, 777)]
        ]
    )
    path_args = [
        "--output",
        tmp_path / "board",
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    stdout = run(
        "live-dashboard", "--input", samples.folder, *path_args, "--mode", "catch-up"
    )
    assert "777" in stdout and "444" not in stdout


def test_lists_and_runs_named_queries(spark, run, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(catalog())
    run("query", "partition_skew", "--data", awkward_dir, "--output", tmp_path / "skew")
    assert spark.read.parquet(str(tmp_path / "skew")).count() == 4
