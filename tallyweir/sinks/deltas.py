"""Merge-on-read tables that a stream maintains by appending a delta for each micro-batch.

Appending never rewrites existing data, so its cost is proportional to the batch size and a batch
may contain arbitrarily late rows. Readers merge the deltas. Small recent deltas are compacted
periodically.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.sinks.table import Load, Table


def add_part(
    table: Table,
    df: DataFrame,
    load: Load | None,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append a delta to an unpartitioned table and compact its small deltas when due."""
    # Files superseded by the last compaction were retained for one batch for in-flight readers.
    table.drop_superseded()
    table.append(df, load)
    table.compact(combine)


class PartialAggregates:
    """Per-key partial aggregates, merged on read. ``keys`` and ``measures`` are DDL strings.

    Measures are summed by default. A keyword argument named after a measure overrides its
    aggregate function, which must be able to re-aggregate its own results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        measures: str,
        **agg_functions: Callable[[str], Column],
    ):
        self.parts = Table(spark, path, f"{keys}, {measures}")
        self.keys = [field.split()[0] for field in keys.split(", ")]
        self._functions = {
            name: agg_functions.get(name, F.sum)
            for name in self.parts.schema.names[len(self.keys) :]
        }

    def add(self, df: DataFrame, load: Load | None = None) -> None:
        """Aggregate and append ``df``, which has the key and measure columns. Keys may repeat."""
        add_part(self.parts, self.combine(df), load, self.combine)

    def read(self) -> DataFrame:
        """Return one row per key. Filters on key columns are pushed down to the stored deltas."""
        deltas = self.parts.read()
        return self.combine(deltas) if self.parts.version() > 1 else deltas

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[
                agg_function(name).alias(name)
                for name, agg_function in self._functions.items()
            ]
        )


class RetractableRows(PartialAggregates):
    """Distinct rows that later batches can retract, stored with weight 1 (insert) or -1 (retract)."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, "weight bigint")

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, load: Load | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the difference."""
        changes = new_df.select(*self.keys, F.lit(1).alias("weight"))
        if self.parts.version():
            changes = self.combine(changes.union(old_df.select(*self.keys, F.lit(-1))))
        add_part(self.parts, changes, load, self.combine)

    def read(self) -> DataFrame:
        return super().read().drop("weight")

    def combine(self, df: DataFrame) -> DataFrame:
        return super().combine(df).where("weight <> 0")
