"""Integer helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_int32(value: Column) -> Column:
    """Cast ``value`` to a signed 32-bit integer, wrapping around on overflow."""
    return F.shiftright(F.shiftleft(value.cast("bigint"), 32), 32).cast("int")


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``; return null if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value))
