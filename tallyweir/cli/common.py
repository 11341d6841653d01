"""Helpers shared by the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register ``handler`` as a subcommand named after it, with its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def seconds(text: str | float) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def show(df: DataFrame, vertical: bool = False) -> None:
    df.show(truncate=False, vertical=vertical)
