"""Lag, lead and running aggregates that stay parallel on skewed keys.

``Window.partitionBy(key)`` sorts all rows of a key in one task. These operators instead split each
key's rows into blocks by position. The window runs within each block, and only one or two rows per
block go through a second, small window that propagates values across blocks.

Use them on raw rows. For data already aggregated to one row per key and time step, the length of
the time range bounds the rows per key, and a plain window is cheaper.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweir.functions.time import floor_div, to_micros, period_index

_STEPS_PER_ARRAY = 10_000


@dataclass(frozen=True)
class Ordering:
    """The sort order of rows partitioned by ``keys``; null keys compare equal.

    ``position`` is the non-null column to sort by. ``block`` is the size of the position range that
    one task handles for one key: a duration for a timestamp, a count for an integer.
    """

    keys: Sequence[str]
    position: str
    block: timedelta | int
    descending: bool = False

    @property
    def block_column(self) -> str:
        return f"_{self.position}_block"

    def reversed(self) -> "Ordering":
        return replace(self, descending=not self.descending)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the block index column. It is retained so chained operators share one shuffle."""
        if self.block_column in df.columns:
            return df
        if isinstance(self.block, timedelta):
            return df.withColumn(
                self.block_column, period_index(self.position, self.block)
            )
        return df.withColumn(
            self.block_column, floor_div(F.col(self.position), self.block)
        )

    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, self.block_column).orderBy(
            self._by(self.position)
        )

    def across_blocks(self, column: str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self._by(column))

    def _by(self, column: str) -> Column:
        return (
            F.desc_nulls_first(column) if self.descending else F.asc_nulls_first(column)
        )


def with_lag(df: DataFrame, ordering: Ordering, **sources: str) -> DataFrame:
    """Add columns holding values from the previous row, each given as ``name=source_column``.

    Positions must be unique within a key. The first row of a key gets nulls.
    """
    values = F.struct(*[F.col(source).alias(name) for name, source in sources.items()])
    block_window = ordering.within_block()
    lagged = ordering.cut(df).withColumns(
        {
            "_before": F.lag(values).over(block_window),
            "_after": F.lead(ordering.position).over(block_window),
        }
    )
    block_first_rows = (
        lagged.where("_before IS NULL OR _after IS NULL")
        .withColumn(
            "_carried", F.lag(values).over(ordering.across_blocks(ordering.position))
        )
        .where("_before IS NULL")
    )
    base_columns = [
        column for column in lagged.columns if column not in ("_before", "_after")
    ]
    remaining_rows = lagged.where("_before IS NOT NULL")
    return remaining_rows.select(*base_columns, "_before.*").unionByName(
        block_first_rows.select(*base_columns, "_carried.*")
    )


def with_lead(df: DataFrame, ordering: Ordering, **sources: str) -> DataFrame:
    """Like :func:`with_lag`, but take the values from the next row."""
    return with_lag(df, ordering.reversed(), **sources)


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: tuple[Callable[[str], Column], str]
) -> DataFrame:
    """Add running aggregates, each given as ``name=(function, column)``.

    The function must be able to merge its own partial results, as ``sum``, ``min`` and ``max`` do.
    Each aggregate covers all rows up to the current position, including ties.
    """
    block_column = ordering.block_column
    df = ordering.cut(df).withColumns(
        {name: F.col(source) for name, (_, source) in aggregates.items()}
    )
    agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()
        }

    # A seed row holds the aggregate of all preceding blocks. Its null position makes it sort first.
    seed_rows = (
        df.groupBy(*ordering.keys, block_column)
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .withColumns(
            aggregate_over(
                ordering.across_blocks(block_column).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            )
        )
        .dropna(how="all", subset=list(agg_funcs))
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(ordering.within_block()))
        .where(F.col(ordering.position).isNotNull())
    )


def lookup_aggregates_as_of(
    probes: DataFrame,
    facts: DataFrame,
    ordering: Ordering,
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Return the running aggregates of ``facts`` as of each distinct key and position in ``probes``.

    Both inputs must contain the ordering's key and position columns, with no nulls.
    """
    lookup_columns = [*ordering.keys, ordering.position]
    distinct_probes = (
        probes.select(lookup_columns).distinct().withColumn("_asked", F.lit(True))
    )
    combined = facts.unionByName(distinct_probes, allowMissingColumns=True)
    return (
        with_running_aggregates(combined, ordering, **aggregates)
        .where("_asked")
        .select(*lookup_columns, *aggregates)
    )


def explode_steps(
    spans: DataFrame, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Explode each row into one row per ``step_ts`` from ``start`` to ``end`` inclusive.

    Empty spans produce no rows. Long spans are exploded in chunks, so no row holds a large array.
    """
    step_micros = to_micros(step)
    chunk_micros = to_micros(step) * _STEPS_PER_ARRAY
    return (
        spans.withColumns({"_first": F.unix_micros(start), "_last": F.unix_micros(end)})
        .where("_first <= _last")
        .selectExpr("*", f"explode(sequence(_first, _last, {chunk_micros}L)) AS _from")
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {chunk_micros - step_micros}L, _last), {step_micros}L)) AS _at",
        )
        .select(*spans.columns, F.timestamp_micros("_at").alias("step_ts"))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, block_size: int
) -> DataFrame:
    """Return one row per key with the ``median`` of an integer column, ignoring nulls.

    Spark's built-in ``median`` collects a group's values in one task's memory. This uses cumulative
    counts over a histogram instead, in blocks of ``block_size`` consecutive integers.
    """
    histogram = df.where(F.col(column).isNotNull()).groupBy(*keys, column).count()
    ordering = Ordering(keys, column, block_size)
    cumulative = with_running_aggregates(histogram, ordering, at_most=(F.sum, "count"))
    cumulative = with_running_aggregates(
        cumulative, ordering.reversed(), at_least=(F.sum, "count")
    )
    # A middle value has at most half of the rows below it and at most half above it.
    middle_values = cumulative.where(
        "at_most - count <= at_least AND at_least - count <= at_most"
    )
    return middle_values.groupBy(*keys).agg(F.avg(column).alias("median"))
