"""HTTP envelopes: ``{"records": [{"key": ..., "value": ...}, ...]}``, one message per record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.json import (
    json_type_sql,
    json_quote_sql,
    with_single_json_value,
)
from tallyweir.operators import decode

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
BAD_ENVELOPE = "bad_envelope"
REJECTED_STATUSES = (MALFORMED, BAD_ENVELOPE)

_RECORDS_EXPR = "try_variant_get(_body, '$.records', 'array<variant>')"
_STATUS_EXPR = f"""
    CASE
        WHEN _body IS NULL THEN '{MALFORMED}'
        WHEN _records IS NULL
            OR exists(_records, it -> try_cast(it AS struct<key: variant>) IS NULL)
            THEN '{BAD_ENVELOPE}'
        WHEN size(_records) = 0 THEN '{EMPTY}'
        ELSE '{OK}'
    END"""

# A number that overflows a double is parsed as infinity, which Spark serializes as a string.
_FINITE_VALUE_EXPR = """
    if(value_type = 'number', replace(translate(_value, '"', ''), 'Infinity', '1e400'), _value)"""


def validate_envelopes(requests: DataFrame) -> DataFrame:
    """Add a ``status`` to each request, using the first of these that applies.

    * ``malformed``: the body is not exactly one strict JSON value.
    * ``bad_envelope``: the body is not an object whose ``records`` is an array of objects.
    * ``empty``: the ``records`` array is empty.
    * ``ok``.
    """
    return _opened(requests).select(*requests.columns, "status")


def explode_envelopes(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per record, or one row with a null ``position`` if none.

    Adds ``status``, ``position``, ``record_key``, ``value_type`` and ``message``, the record's
    value as JSON text. The value itself is not validated here.
    """
    # The variants provide the JSON types; a second parse provides the raw text as it was sent.
    raw_records = (
        "from_json(body, 'records array<struct<key: string, value: string>>').records"
    )
    key_type, value_type = (
        json_type_sql(f"try_variant_get(_it._records, '$.{name}', 'variant')")
        for name in ("key", "value")
    )
    return (
        _opened(requests)
        .selectExpr("*", f"if(status = '{OK}', {raw_records}, NULL) AS _as_sent")
        .selectExpr(
            *requests.columns,
            "status",
            "posexplode_outer(arrays_zip(_records, _as_sent)) AS (position, _it)",
        )
        .selectExpr("*", f"{value_type} AS value_type", "_it._as_sent.value AS _value")
        .selectExpr(
            *requests.columns,
            "status",
            "position",
            f"if({key_type} = 'string', _it._as_sent.key, NULL) AS record_key",
            "value_type",
            f"if(value_type = 'string', {json_quote_sql('_value')}, {_FINITE_VALUE_EXPR}) AS message",
        )
    )


def unnest_envelopes(requests: DataFrame) -> DataFrame:
    """Extract the messages from valid envelopes, deduplicating redelivered requests."""
    return (
        explode_envelopes(requests.distinct())
        .where("position IS NOT NULL")
        .select(
            "request_id",
            "position",
            "topic",
            "received_ts",
            "record_key",
            "value_type",
            "message",
        )
    )


def audit_requests(requests: DataFrame) -> DataFrame:
    """Return each request's status and its counts of ``records``, ``accepted`` ones and ``copies``.

    Duplicates are decoded in their own partitions and the counts are then divided by ``copies``,
    which avoids shuffling the request bodies.
    """
    return (
        decode.decode_messages(explode_envelopes(requests), payload="message")
        .groupBy("request_id", "topic", "status")
        .agg(
            F.count("position").alias("records"),
            F.count_if(F.col("reason") == decode.OK).alias("accepted"),
            F.expr("count_if(position IS NULL OR position = 0) AS copies"),
        )
        .withColumns(
            {name: F.expr(f"{name} DIV copies") for name in ("records", "accepted")}
        )
    )


def _opened(requests: DataFrame) -> DataFrame:
    parsed = with_single_json_value(requests, "_body", F.col("body"))
    parsed = parsed.selectExpr("*", f"{_RECORDS_EXPR} AS _records")
    # Use a generator to block predicate pushdown, which would duplicate the parsing expression in
    # downstream filters on the status.
    return parsed.selectExpr("*", f"explode(array({_STATUS_EXPR})) AS status")
