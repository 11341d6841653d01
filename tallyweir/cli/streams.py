"""CLI commands that run streaming jobs."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.cli.common import add_command, instant, seconds, show
from tallyweir.operators.dashboard import GAUGE_RANGE
from tallyweir.operators.totals import WINDOW
from tallyweir.sinks.http import Endpoint
from tallyweir.sources import tables
from tallyweir.sources.kafka import TopicSettings, read_topic
from tallyweir.streaming import activity, alerts, routing
from tallyweir.streaming.dashboard import LiveDashboard
from tallyweir.streaming.deployments import Deployment
from tallyweir.streaming.monitor import StreamMonitor
from tallyweir.streaming.runner import RunMode, StreamSettings
from tallyweir.streaming.totals import BridgeTotalsJob, estimate_bytes_per_window

_TOPIC_INPUTS = [tables.TOPIC_MESSAGES]
# Job name -> (job class, streaming input tables, *static lookup tables).
_JOBS = {
    "sliding-totals": (activity.SlidingTotals, _TOPIC_INPUTS),
    "user-sessions": (activity.UserSessions, _TOPIC_INPUTS),
    "event-time-totals": (activity.EventTimeTotals, _TOPIC_INPUTS),
    "running-totals": (activity.RunningTotals, _TOPIC_INPUTS),
    "retry-free-totals": (activity.DeduplicatedTotals, _TOPIC_INPUTS),
    "stalled-partitions": (alerts.StalledPartitions, _TOPIC_INPUTS),
    "error-alerts": (alerts.ErrorAlerts, [tables.METRIC_SAMPLES]),
    "start-delays": (
        alerts.RunStartDelays,
        [tables.RUN_SUBMISSIONS, tables.RUN_STATUSES],
    ),
    "outcome-counters": (routing.OutcomeCounters, [tables.INPUT_RECORDS]),
    "errors-by-release": (
        routing.ErrorsByRelease,
        [tables.INPUT_RECORDS],
        tables.RUN_SUBMISSIONS,
    ),
    "monitored-routing": (
        routing.MonitoredRouting,
        [tables.INPUT_RECORDS],
        tables.RUN_SUBMISSIONS,
    ),
}


def add_commands(subparsers) -> None:
    _add_mode_argument(add_command(subparsers, totals))

    parser = add_command(subparsers, lag)
    parser.add_argument("--input", required=True, help="folder of Parquet messages")
    parser.add_argument("--output", required=True, help="the totals job's OUTPUT_DIR")
    parser.add_argument("--group", required=True)
    parser.add_argument("--deployment", type=int, default=1)

    parser = _add_stream_arguments(add_command(subparsers, bridge_totals))
    parser.add_argument("--input", required=True, help="folder of Parquet requests")

    parser = _add_stream_arguments(add_command(subparsers, route_stream))
    parser.add_argument("--input", required=True, help="folder of Parquet records")

    parser = _add_stream_arguments(add_command(subparsers, live_dashboard))
    parser.add_argument(
        "--input", required=True, help="folder of Parquet metric samples"
    )
    parser.add_argument(
        "--shown", type=seconds, default=GAUGE_RANGE, help="seconds to show"
    )

    parser = _add_stream_arguments(add_command(subparsers, stream))
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )


def find_missing_env_vars(env: Mapping[str, str]) -> list[str]:
    """Return the variables required by the totals job that are unset or empty in ``env``."""
    required = ["OUTPUT_DIR", "CHECKPOINT_DIR"]
    required += [] if env.get("SOURCE_DIR") else ["KAFKA_BOOTSTRAP", "TOPIC"]
    return [name for name in required if not env.get(name)]


def totals(spark: SparkSession, args: Namespace) -> None:
    """Publish window totals for the topic, configured through environment variables."""
    get_env = os.environ.get
    source_dir = os.environ.get("SOURCE_DIR")
    clock = get_env("CLOCK", "arrival" if source_dir else "wall")
    start_position = get_env("START", "newest")
    if clock not in ("arrival", "wall") or start_position not in ("newest", "oldest"):
        raise ValueError(
            "CLOCK must be 'arrival' or 'wall', and START 'newest' or 'oldest'"
        )

    not_before = get_env("NOT_BEFORE")
    sink_url = get_env("SINK_ENDPOINT")
    connections = int(get_env("SINK_CONNECTIONS", Endpoint.connections))
    deployment = Deployment(
        os.environ["OUTPUT_DIR"],
        int(get_env("DEPLOYMENT", 1)),
        window=seconds(get_env("WINDOW_SECONDS", WINDOW.total_seconds())),
        not_before=instant(not_before) if not_before else None,
        wall_clock=clock == "wall",
        endpoint=Endpoint(sink_url, connections) if sink_url else None,
        group=get_env("GROUP_ID"),
    )
    if source_dir:
        max_files = int(get_env("FILES_PER_BATCH", tables.FILES_PER_BATCH))
        max_bytes = (
            estimate_bytes_per_window(spark, deployment.window)
            if deployment.wall_clock
            else 0
        )
        max_bytes = int(get_env("BYTES_PER_BATCH", max_bytes))
        messages = tables.TOPIC_MESSAGES.read_stream(
            spark, source_dir, max_files, max_bytes
        )
        backlog = (
            tables.TOPIC_MESSAGES.read(spark, source_dir)
            if start_position == "newest"
            else None
        )
    else:
        messages = read_topic(spark, TopicSettings.from_environment(os.environ))
        backlog = None

    delay = seconds(get_env("DELAY_SECONDS", StreamSettings.delay.total_seconds()))
    mode = RunMode(args.mode)
    settings = StreamSettings(os.environ["CHECKPOINT_DIR"], mode, delay, name="totals")
    with _monitor_queries(spark, get_env("METRICS_DIR")):
        _await_queries(spark, deployment.start(messages, settings, backlog))


def lag(spark: SparkSession, args: Namespace) -> None:
    """Show the current per-partition lag of the totals job's consumer group."""
    job = Deployment(args.output, args.deployment, group=args.group).job(spark)
    messages = tables.TOPIC_MESSAGES.read(spark, args.input)
    show(job.group.current_lag(messages).orderBy("lag_offsets", ascending=False))


def bridge_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish window totals for envelopes posted to the bridge."""
    job = BridgeTotalsJob(spark, args.output)
    settings = _build_stream_settings(args)
    requests = _read_input_stream(spark, args, tables.BRIDGE_REQUESTS, args.input)
    with _monitor_queries(spark, args.metrics):
        _await_queries(spark, [job.run(requests, settings)])


def route_stream(spark: SparkSession, args: Namespace) -> None:
    """Route records to the data and errors directories as new files arrive."""
    records = _read_input_stream(spark, args, tables.INPUT_RECORDS, args.input)
    with _monitor_queries(spark, args.metrics):
        _await_queries(
            spark,
            [routing.route_stream(records, args.output, _build_stream_settings(args))],
        )


def live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh a stored dashboard as samples arrive, showing recent totals after each refresh."""
    samples = _read_input_stream(spark, args, tables.METRIC_SAMPLES, args.input)

    def show_totals(dashboard: LiveDashboard) -> None:
        totals_df = dashboard.panels(args.shown).totals.orderBy("step_ts")
        totals_df.show(args.shown // dashboard.grid.step, truncate=False)

    dashboard = LiveDashboard(spark, args.output)
    with _monitor_queries(spark, args.metrics):
        _await_queries(
            spark,
            [
                dashboard.run(
                    samples, _build_stream_settings(args), after_refresh=show_totals
                )
            ],
        )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a named streaming job as new files arrive in its input tables."""
    job_cls, stream_tables, *lookup_tables = _JOBS[args.job]
    inputs = [
        _read_input_stream(spark, args, table, table.path_in(args.data))
        for table in stream_tables
    ]
    inputs += [table.load(spark, args.data) for table in lookup_tables]
    with _monitor_queries(spark, args.metrics):
        _await_queries(
            spark,
            [job_cls(spark, args.output).run(*inputs, _build_stream_settings(args))],
        )


def _add_mode_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mode", choices=[mode.value for mode in RunMode], default=RunMode.LIVE.value
    )


def _add_stream_arguments(parser: ArgumentParser) -> ArgumentParser:
    _add_mode_argument(parser)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument(
        "--delay",
        type=seconds,
        default=StreamSettings.delay,
        help="seconds before publishing",
    )
    parser.add_argument(
        "--every",
        type=seconds,
        default=StreamSettings.trigger,
        help="seconds between batches",
    )
    parser.add_argument("--files-per-batch", type=int, default=tables.FILES_PER_BATCH)
    parser.add_argument(
        "--bytes-per-batch", type=int, help="a limit in the place of that in files"
    )
    parser.add_argument(
        "--metrics", help="a folder for samples of the job's own counters"
    )
    return parser


def _build_stream_settings(args: Namespace) -> StreamSettings:
    mode = RunMode(args.mode)
    name = getattr(args, "job", args.command)
    return StreamSettings(args.checkpoint, mode, args.delay, args.every, name)


def _read_input_stream(
    spark: SparkSession, args: Namespace, table: tables.InputTable, path: str
) -> DataFrame:
    return table.read_stream(spark, path, args.files_per_batch, args.bytes_per_batch)


def _monitor_queries(
    spark: SparkSession, metrics_dir: str | None
) -> AbstractContextManager:
    """Return a context manager that records query metrics if ``metrics_dir`` is set.

    Samples use the application id as their deployment label, so all jobs can share one directory.
    """
    app_id = spark.sparkContext.applicationId
    return StreamMonitor(spark, metrics_dir, app_id) if metrics_dir else nullcontext()


def _await_queries(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Block until any query terminates, then stop the rest and propagate any failure."""
    while all(query.isActive for query in queries):
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()
    for query in queries:
        query.stop()
    for query in queries:
        query.awaitTermination()
