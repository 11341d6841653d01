"""Decode message payloads into events, or assign a rejection reason.

An event is a JSON object with a ``user`` and a ``counter``. Decoding never raises, supports both
batch and streaming input, and runs entirely in the JVM.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.json import (
    json_object_to_map,
    json_type_sql,
    with_first_json_value,
)
from tallyweir.functions.json_syntax import (
    STRING_CONTENT,
    STRING_END,
    JSON_STRING_CHAR,
    replace_lone_surrogates,
)
from tallyweir.functions.text import decode_utf8

OK = "ok"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"
NULL_KEY = "null_key"
REJECT_REASONS = (MALFORMED, UNKNOWN_FIELD, BAD_TYPE, NULL_KEY)

MESSAGE_ID_COLUMNS = ("partition_no", "offset_no")

_STRING_PATTERN = f'"{STRING_CONTENT}{STRING_END}'
# Matches a string (preserved) or a fraction whose extra digits would make the parser round or fail.
_LONG_FRACTION_PATTERN = rf"(?s)({_STRING_PATTERN})|(\.[0-9]{{20}})[0-9]++(?![eE])"
# The parser rejects oversized field names and integers. Shorter payloads cannot contain either.
_LONG_TOKEN_LENGTH = 900
# Captures the closing quote of a valid name too long to be a known field, or a string (preserved).
_LONG_NAME_PATTERN = rf'(?s)"{JSON_STRING_CHAR}{{{_LONG_TOKEN_LENGTH},}}+(")(?=\s*+:)|({_STRING_PATTERN})'
# The pattern captures everything up to the next oversized integer value, then the integer itself.
_LONG_INTEGER_TOKEN = (
    rf"(?<=[:,\[\s])-?[1-9][0-9]{{{_LONG_TOKEN_LENGTH},}}+(?=\s*+[,\]}}])"
)
_LONG_INTEGER_PATTERN = rf'(?s)\G((?:{_STRING_PATTERN}|(?!{_LONG_INTEGER_TOKEN})[^"])*+)({_LONG_INTEGER_TOKEN})'


@dataclass(frozen=True)
class EventFields:
    """The JSON field names producers use for an event, and whether extra fields are allowed."""

    user: str = "user"
    counter: str = "counter"
    allow_others: bool = False

    def __post_init__(self):
        names_are_valid = all(
            re.fullmatch(r"[\w-]+", name, re.ASCII) for name in self.names
        )
        if not names_are_valid or self.user == self.counter:
            raise ValueError(
                "Field names must differ, and hold only letters, digits, _ and -"
            )

    @property
    def names(self) -> tuple[str, str]:
        return self.user, self.counter


DEFAULT_FIELDS = EventFields()


def decode_messages(
    messages: DataFrame, payload: str = "payload", fields: EventFields = DEFAULT_FIELDS
) -> DataFrame:
    """Add ``reason``, plus ``user_name`` and ``counter``, which are null unless the reason is 'ok'.

    A rejected message gets the first reason that applies:

    * ``malformed``: the text does not begin with a strict JSON object.
    * ``unknown_field``: the object has a field other than ``user`` and ``counter``.
    * ``bad_type``: the user is nested, or the counter is not a 32-bit number or integer string.
    * ``null_key``: the user is missing or null.

    A missing, null or blank counter defaults to 0, and a fraction is truncated toward zero. A lone
    surrogate in a name is replaced with U+FFFD.
    """
    df = messages.withColumn("_text", decode_utf8(payload))
    df = df.withColumn("_plain", F.col("_text").rlike(_fast_path_pattern(fields)))
    normalized = _normalize_json(F.col("_text"))
    df = df.withColumn(
        "_text", F.when(F.col("_plain"), F.col("_text")).otherwise(normalized)
    )
    df, slow_path_expr = _parse_json_payload(df, "if(_plain, NULL, _text)", fields)
    # Use a generator to block predicate pushdown. A filter pushed below a plain projection gets its
    # own copy of the expression, which would parse each message many times.
    result = F.expr(
        f"inline(array(if(_plain, {_fast_path_expr(fields)}, {slow_path_expr})))"
    )
    return df.select(*messages.columns, result)


def decode_valid_events(
    messages: DataFrame, payload: str = "payload", fields: EventFields = DEFAULT_FIELDS
) -> DataFrame:
    """Return the messages that decode successfully, with their ``user_name`` and ``counter``."""
    return (
        decode_messages(messages, payload, fields)
        .where(F.col("reason") == OK)
        .drop("reason")
    )


def get_rejected_messages(
    messages: DataFrame, fields: EventFields = DEFAULT_FIELDS
) -> DataFrame:
    """Return the messages that fail to decode, with their ``reason``."""
    decoded = decode_messages(messages, fields=fields)
    return decoded.where(F.col("reason") != OK).drop("user_name", "counter")


def format_rejects(rejects: DataFrame) -> DataFrame:
    """Replace each rejected message's binary payload with its text and size, for inspection."""
    return rejects.select(
        *MESSAGE_ID_COLUMNS,
        "arrived_ts",
        "msg_key",
        "reason",
        decode_utf8("payload").alias("raw_text"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def recover_misnamed_fields(
    rejects: DataFrame, fields: EventFields = DEFAULT_FIELDS
) -> DataFrame:
    """Reprocess messages rejected as 'unknown_field' with lenient field name matching.

    ``user`` and ``counter`` are matched ignoring ASCII case, the last occurrence in the payload
    takes precedence, and all other fields are dropped. Returns the recovered messages as events.
    """
    misnamed = rejects.where(F.col("reason") == UNKNOWN_FIELD).drop("reason")
    repaired = decode_utf8("payload")
    for name in fields.names:
        # Any character may also be written as a Unicode escape.
        char_patterns = (
            rf"(?:{c}|\\u{ord(c.lower()):04x}|\\u{ord(c.upper()):04x})" for c in name
        )
        name_pattern = '(?i)"' + "".join(char_patterns) + r'"(?=\s*+:)'
        repaired = F.regexp_replace(repaired, name_pattern, f'"{name}"')
    lenient_fields = replace(fields, allow_others=True)
    events = decode_valid_events(
        misnamed.withColumn("_repaired", repaired), "_repaired", lenient_fields
    )
    return events.drop("_repaired")


def _normalize_json(text: Column) -> Column:
    """Rewrite tokens the parser would corrupt or reject, without changing the decoded result.

    An oversized field name becomes an empty one, which is still an unknown field. An oversized
    integer is quoted, which yields the same user and is still out of range for a counter.
    """
    sanitized = F.regexp_replace(text, _LONG_NAME_PATTERN, "$1$1$2")
    sanitized = F.regexp_replace(sanitized, _LONG_INTEGER_PATTERN, '$1"$2"')
    text = F.when(F.octet_length(text) > _LONG_TOKEN_LENGTH, sanitized).otherwise(text)
    return F.regexp_replace(
        replace_lone_surrogates(text), _LONG_FRACTION_PATTERN, "$1$2"
    )


def _fast_path_pattern(fields: EventFields) -> str:
    """Build a regex for the usual payload format, which is valid as is and can skip the parser.

    It requires both fields, a user name without escapes and an integer that cannot overflow.
    """
    user = rf'"{fields.user}": ?"[^"\\\x00-\x1f]*+"'
    counter = rf'"{fields.counter}": ?(?:-?(?:0|[1-9][0-9]{{0,8}})|"-?[0-9]{{1,9}}")'
    return rf"\A\{{(?:{user}, ?{counter}|{counter}, ?{user})\}}\z"


def _fast_path_expr(fields: EventFields) -> str:
    """Build the SQL expression that decodes a ``_text`` matching the fast-path pattern."""
    user, counter = (
        f"""substring_index(_text, '"{name}":', -1)""" for name in fields.names
    )
    return f"""
        struct(
            '{OK}' AS reason,
            substring_index(substring_index({user}, '"', 2), '"', -1) AS user_name,
            int(btrim(substring_index({counter}, ',', 1), ' "}}')) AS counter
        )"""


def _parse_json_payload(
    df: DataFrame, text_expr: str, fields: EventFields
) -> tuple[DataFrame, str]:
    """Return ``df`` with parsing and validation columns, and the SQL for the result built on them."""
    user, counter = (f"try_element_at(_fields, '{name}')" for name in fields.names)
    unknown_fields = f"array_except(map_keys(_fields), array{fields.names})"
    # A number with an exponent is parsed as a double, which may round it to an integer.
    # Extract the original literal from the text to preserve its precision.
    exponent_pattern = rf'"{fields.counter}"\s*+:\s*+([-0-9.]++[eE][-+]?[0-9]{{1,3}}+)'
    raw_number = f"regexp_extract(_text, r'{exponent_pattern}')"
    exact_decimal = f"""
        if(try_cast({raw_number} AS double) = double({counter}),
            try_cast({raw_number} AS decimal(38, 27)), try_cast({counter} AS decimal(38, 27)))"""
    counter_expr = rf"""
        CASE
            WHEN _counter_type = 'null' THEN 0
            WHEN _counter_type = 'number' THEN try_cast({exact_decimal} DIV 1 AS int)
            WHEN _counter_type <> 'string' THEN NULL
            WHEN _counter_text = '' THEN 0
            WHEN _counter_text RLIKE r'\A[+-]?[0-9]++\z' THEN try_cast(_counter_text AS int)
        END"""
    reason_expr = f"""
        CASE
            WHEN _fields IS NULL THEN '{MALFORMED}'
            WHEN {not fields.allow_others} AND size({unknown_fields}) > 0 THEN '{UNKNOWN_FIELD}'
            WHEN _user_type IN ('object', 'array') OR _counter IS NULL THEN '{BAD_TYPE}'
            WHEN _user_type = 'null' THEN '{NULL_KEY}'
            ELSE '{OK}'
        END"""
    validated = (
        with_first_json_value(df, "_document", F.expr(text_expr))
        .withColumn("_fields", json_object_to_map("_document"))
        .selectExpr(
            "*",
            f"if(_fields IS NULL, NULL, {json_type_sql(user)}) AS _user_type",
            f"if(_fields IS NULL, NULL, {json_type_sql(counter)}) AS _counter_type",
            rf"btrim(try_cast({counter} AS string), ' \t\n\r\u000B\u000C') AS _counter_text",
        )
        .selectExpr("*", f"{counter_expr} AS _counter")
        .selectExpr("*", f"{reason_expr} AS _reason")
        .selectExpr(
            "*",
            f"json_tuple(if(_reason = '{OK}', _text, NULL), '{fields.user}') AS _user",
        )
    )
    result_expr = f"""
        struct(
            _reason AS reason,
            if(_reason = '{OK}', _user, NULL) AS user_name,
            if(_reason = '{OK}', _counter, NULL) AS counter
        )"""
    return validated, result_expr
