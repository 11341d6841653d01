"""Fallible transforms of record text. Each returns null on failure instead of raising."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ORDER_PATTERN = r"\A[^;]*+;[0-9]{1,9};[0-9]{1,9}\.[0-9]{2}\z"


def affordable_units(order: Column) -> Column:
    """Convert ``name;amount;price`` to ``name;units``, where units is ``floor(amount / price)``.

    The price must have two decimal places. Returns null for malformed input or a zero price.
    """
    name, amount, price = (
        F.split_part(order, F.lit(";"), F.lit(part)) for part in (1, 2, 3)
    )
    price_cents = F.replace(price, F.lit(".")).try_cast("bigint")
    units = F.call_function(
        "div", amount.try_cast("int").cast("bigint") * 100, F.nullifzero(price_cents)
    )
    return F.when(
        order.rlike(_ORDER_PATTERN), F.concat(name, F.lit(";"), units.cast("string"))
    )


def make_fallible_transform(
    func: Callable[[str], str | None],
    errors: tuple[type[Exception], ...] = (Exception,),
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF, for logic that Spark's built-in functions cannot express.

    The result is null if ``func`` returns None or raises one of ``errors``, or if its input or
    output is not valid Unicode. Narrow ``errors`` so that an outage fails the task, which Spark
    retries, instead of being treated as bad data. Null inputs are never passed to ``func``.
    """

    def try_apply(value: bytes | None) -> bytes | None:
        try:
            result = None if value is None else func(value.decode())
            return None if result is None else str(result).encode()
        except (UnicodeError, *errors):
            return None

    def apply_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(try_apply, batch.to_pylist()), pa.binary())

    def transform(text: Column) -> Column:
        # The function may be nondeterministic, so Spark must not evaluate it twice for one row.
        return (
            F.arrow_udf(apply_batch, "binary")
            .asNondeterministic()(text.cast("binary"))
            .cast("string")
        )

    return transform
