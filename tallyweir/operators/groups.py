"""Add group aggregates to every row, using salting to spread skewed groups across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 1024


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[[str], Column], Column | str],
) -> DataFrame:
    """Add aggregates over the rows with the same ``keys``, each as ``name=(function, column)``.

    The function must be able to merge its own partial results, as ``sum``, ``min`` and ``max`` do.
    Rows with a null key get nulls. Each group is salted by ``spread_by``, a column that varies
    within it. Partial aggregates are computed per salt bucket, merged, and joined back on the
    salted key.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALT_BUCKETS))
    )
    window = Window.partitionBy(*keys)
    merge_exprs = {
        name: agg_func(name).over(window) for name, (agg_func, _) in aggregates.items()
    }
    aggregated = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *[
                agg_func(source).alias(name)
                for name, (agg_func, source) in aggregates.items()
            ]
        )
        .withColumns(merge_exprs)
    )
    return salted.join(aggregated, [*keys, "_salt"], "left").select(
        *df.columns, *aggregates
    )
