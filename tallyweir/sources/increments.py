"""Split a backlog into incremental loads and compute the time range that a load covers."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.time import HOUR, to_micros, period_index


class TimeSpan(NamedTuple):
    """An inclusive time range in epoch microseconds. Its predicates are pushed down to Parquet."""

    first: int
    last: int

    def widened(self, before: timedelta, after: timedelta = timedelta(0)) -> "TimeSpan":
        return TimeSpan(self.first - to_micros(before), self.last + to_micros(after))

    def onward(self, column: str) -> Column:
        return F.expr(f"{column} >= timestamp_micros({self.first})")

    def overlaps(self, start_col: str, end_col: str) -> Column:
        return self.onward(end_col) & F.expr(
            f"{start_col} <= timestamp_micros({self.last})"
        )

    def covers(self, column: str) -> Column:
        return self.overlaps(column, column)


def time_span_aggregates(time_col: Column | str) -> dict[str, Column]:
    """Return the aggregate expressions for a :class:`TimeSpan`, keyed by field name."""
    return {
        "first": F.unix_micros(F.min(time_col)),
        "last": F.unix_micros(F.max(time_col)),
    }


def get_time_span(df: DataFrame, column: str) -> TimeSpan | None:
    """Return the min and max of a timestamp column, or None if ``df`` is empty."""
    min_micros, max_micros = df.agg(*time_span_aggregates(column).values()).first()
    return None if min_micros is None else TimeSpan(min_micros, max_micros)


def split_by_time(
    df: DataFrame,
    column: str,
    num_slices: int,
    unit: timedelta = HOUR,
    overlap: int = 0,
) -> list[DataFrame]:
    """Split ``df`` into roughly equal time ranges aligned to ``unit``, oldest first.

    Each slice also includes the preceding ``overlap`` units, like the lookback window that an
    incremental loader uses to pick up late-arriving rows.
    """
    first, last = df.agg(
        period_index(F.min(column), unit), period_index(F.max(column), unit)
    ).first()
    if first is None:
        return [df]
    boundaries = [
        first + (last + 1 - first) * i // num_slices for i in range(num_slices + 1)
    ]
    return [
        df.where(
            f"{column} >= timestamp_micros({(start - overlap) * to_micros(unit)}) "
            f"AND {column} < timestamp_micros({end * to_micros(unit)})"
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]
