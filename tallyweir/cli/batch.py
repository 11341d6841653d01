"""CLI commands that run batch jobs."""

import json
import re
from argparse import ArgumentParser, Namespace
from pkgutil import resolve_name

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyweir.cli.common import add_command, instant, seconds, show
from tallyweir.jobs.compaction import compact_objects
from tallyweir.jobs.dashboard import build_dashboard_from_samples
from tallyweir.jobs.decoding import count_rejects_by_cause, decode_topic
from tallyweir.jobs.routing import RoutingJob
from tallyweir.operators import labels
from tallyweir.operators.dashboard import UNBOUNDED_GRID, TimeGrid
from tallyweir.operators.records import RecordType
from tallyweir.operators.routing import RoutingPolicy, is_not_marker
from tallyweir.operators.series import LABEL_COLUMNS
from tallyweir.operators.sink_objects import committed_objects, newest_per_route
from tallyweir.plans import catalog
from tallyweir.sources.objects import read_objects
from tallyweir.sources.records import records_from_text, records_from_values
from tallyweir.sources.tables import (
    INPUT_RECORDS,
    METRIC_SAMPLES,
    RUN_SUBMISSIONS,
    TOPIC_MESSAGES,
)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, route)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="Parquet records")
    source_group.add_argument("--text", help="text files with one record per line")
    source_group.add_argument("--values", nargs="+", help="the records themselves")
    parser.add_argument("--output", required=True)
    for option in ("--is-valid", "--on-success", "--on-error"):
        parser.add_argument(
            option, type=resolve_name, help="module:function from column to column"
        )

    parser = add_command(subparsers, decode)
    parser.add_argument("--input", required=True, help="Parquet messages")
    parser.add_argument("--output", required=True, help="a new folder")
    parser.add_argument("--schema", required=True, help="the record type in DDL")
    parser.add_argument(
        "--required", nargs="+", default=(), help="paths of required fields"
    )
    parser.add_argument(
        "--defaults", type=json.loads, default={}, help="JSON: values by path"
    )

    parser = add_command(subparsers, dashboard)
    parser.add_argument("--input", required=True, help="Parquet metric samples")
    parser.add_argument("--output", required=True, help="a new folder")
    _add_grid_arguments(parser)

    parser = add_command(subparsers, range_query)
    parser.add_argument("metric")
    parser.add_argument(
        "--input", required=True, help="Parquet samples; labels may be a map"
    )
    parser.add_argument(
        "--submissions", help="Parquet submissions, for release and submitter"
    )
    parser.add_argument(
        "--where", type=_parse_matcher, nargs="+", default=(), help="such as zone=~eu.*"
    )
    parser.add_argument("--by", nargs="+", default=(), help="the labels to keep apart")
    parser.add_argument(
        "--output", help="a new folder; without it the newest rows are shown"
    )
    _add_grid_arguments(parser)

    parser = add_command(subparsers, latest)
    parser.add_argument(
        "--input", required=True, help="the folder that holds both routes"
    )

    parser = add_command(subparsers, compact)
    parser.add_argument(
        "--input", required=True, help="the folder that holds both routes"
    )
    parser.add_argument("--output", required=True, help="a new folder")

    parser = add_command(subparsers, query)
    parser.add_argument("name", choices=catalog(), metavar="name")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="a new folder; without it the first rows are shown"
    )


def route(spark: SparkSession, args: Namespace) -> None:
    """Route records to the data and errors directories in a single batch run."""
    if args.values:
        records = records_from_values(spark, args.values, job_id="values")
    elif args.text:
        records = records_from_text(spark, args.text, job_id="text")
    else:
        records = INPUT_RECORDS.read(spark, args.input)
    policy = RoutingPolicy(
        args.is_valid or is_not_marker,
        on_success=args.on_success,
        on_error=args.on_error,
    )
    job = RoutingJob(spark, args.output, policy)
    run_id = job.run(records)
    show(job.runs().where(F.col("run_id") == run_id), vertical=True)


def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode messages into typed records and show reject counts by cause."""
    record_type = RecordType(args.schema, args.required, args.defaults)
    messages = TOPIC_MESSAGES.read(spark, args.input)
    show(
        count_rejects_by_cause(decode_topic(messages, record_type, args.output).rejects)
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build and write the error dashboard panels."""
    samples = METRIC_SAMPLES.read(spark, args.input)
    panels = build_dashboard_from_samples(samples, args.output, _build_time_grid(args))
    show(panels.gauge.orderBy("range_end", ascending=False))


def range_query(spark: SparkSession, args: Namespace) -> None:
    """Filter a metric's series by label and sum them by the grouping labels at each step."""
    samples = spark.read.parquet(args.input)
    if args.submissions:
        submissions = RUN_SUBMISSIONS.read(spark, args.submissions)
        samples = labels.with_run_labels(samples, submissions)
    elif "labels" not in samples.columns:
        samples = labels.with_labels(samples, LABEL_COLUMNS)
    panel = labels.Panel(args.metric, args.where, args.by)
    result = labels.range_query(samples, {args.metric: panel}, _build_time_grid(args))
    if args.output:
        result.write.parquet(args.output)
    else:
        show(result.orderBy(F.desc("step_ts"), "labels"))


def latest(spark: SparkSession, args: Namespace) -> None:
    """Show the latest committed file for each route."""
    show(
        newest_per_route(committed_objects(read_objects(spark, args.input))),
        vertical=True,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small line-delimited files into fewer, larger files."""
    show(compact_objects(read_objects(spark, args.input), args.output))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    result = catalog()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        show(result)


def _add_grid_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=instant, help="ISO time, UTC unless it says otherwise"
    )
    parser.add_argument("--end", type=instant, help="by default the newest sample")
    parser.add_argument(
        "--step", type=seconds, default=UNBOUNDED_GRID.step, help="seconds"
    )
    parser.add_argument(
        "--lookback", type=seconds, default=UNBOUNDED_GRID.lookback, help="seconds"
    )


def _build_time_grid(args: Namespace) -> TimeGrid:
    return TimeGrid(args.step, args.lookback, args.start, args.end)


def _parse_matcher(text: str) -> labels.LabelMatcher:
    return labels.LabelMatcher(*re.split("(=~|!~|!=|=)", text, maxsplit=1))
