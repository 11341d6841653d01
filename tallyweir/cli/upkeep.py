"""CLI commands for incremental loads and table maintenance. All are idempotent."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from tallyweir.cli.common import add_command, show
from tallyweir.functions.time import DAY
from tallyweir.jobs.daily_totals import DailyTotals
from tallyweir.jobs.event_store import EventStore
from tallyweir.jobs.replay import CorrectableTotals
from tallyweir.jobs.retention import RETENTION, TopicArchive
from tallyweir.jobs.run_table import RunTable
from tallyweir.sinks.table import Load
from tallyweir.sources.tables import RUN_STATUSES, TOPIC_MESSAGES

_WRITER_ID = "command_line"


def add_commands(subparsers) -> None:
    for handler in (ingest, upsert_runs, repair):
        _add_load_command(subparsers, handler)
    parser = _add_load_command(subparsers, merge_daily)
    help_text = (
        "the last day that gets no more messages; by default the one before the newest"
    )
    parser.add_argument("--complete-through", type=date.fromisoformat, help=help_text)
    _add_load_command(subparsers, replay, numbered=True)
    parser = add_command(subparsers, replay_quarantine)
    parser.add_argument(
        "--table", required=True, help="the folder of the stored totals"
    )
    parser = _add_load_command(subparsers, archive, numbered=True)
    parser.add_argument(
        "--days", type=float, default=RETENTION.days, help="how long to keep"
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Write new messages as events or to quarantine, skipping those already ingested."""
    EventStore(spark, args.table).load(TOPIC_MESSAGES.read(spark, args.input))


def merge_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge messages into the daily totals; the latest day may be incomplete."""
    messages = TOPIC_MESSAGES.read(spark, args.input)
    DailyTotals(spark, args.table).merge(messages, args.complete_through)


def upsert_runs(spark: SparkSession, args: Namespace) -> None:
    """Upsert status changes into the run table."""
    RunTable(spark, args.table).upsert(RUN_STATUSES.read(spark, args.input))


def replay(spark: SparkSession, args: Namespace) -> None:
    """Load messages into the stored window totals and replay those with incorrect field names."""
    totals = CorrectableTotals(spark, args.table)
    totals.load(TOPIC_MESSAGES.read(spark, args.input), Load(_WRITER_ID, args.load))
    totals.replay()


def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Replay messages quarantined for incorrect field names. The totals job must be stopped."""
    CorrectableTotals(spark, args.table).replay()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile stored window totals against the topic and correct any mismatches."""
    messages = TOPIC_MESSAGES.read(spark, args.input)
    show(CorrectableTotals(spark, args.table).repair(messages).groupBy("fault").count())


def archive(spark: SparkSession, args: Namespace) -> None:
    """Append messages to the topic archive and expire those past the retention period."""
    topic_archive = TopicArchive(spark, args.table)
    topic_archive.add(
        TOPIC_MESSAGES.read(spark, args.input), Load(_WRITER_ID, args.load)
    )
    show(topic_archive.expire(args.days * DAY))
    for unused_dir in topic_archive.table.unused_folders():
        print(f"No longer in use: {unused_dir}")


def _add_load_command(subparsers, run, numbered: bool = False) -> ArgumentParser:
    parser = add_command(subparsers, run)
    parser.add_argument("--input", required=True, help="the Parquet files of this load")
    parser.add_argument("--table", required=True, help="the folder of the stored table")
    if numbered:
        help_text = "a rising number; a load with one that was used before adds nothing"
        parser.add_argument("--load", type=int, required=True, help=help_text)
    return parser
