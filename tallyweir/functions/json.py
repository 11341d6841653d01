"""Strict JSON parsing on top of Spark's variant type.

Variants are used to validate JSON and to extract types and numbers, but not strings: Spark decodes
those with the JVM's default charset, which corrupts them when that charset is not UTF-8.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in variants, unless the session already sets this option.

    Spark exposes this only as a session config and reads it at query execution time. Sessions
    created by this library enable it at startup.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def with_first_json_value(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Add the first JSON value in ``text`` as a variant column, or null if it is malformed.

    Trailing content is ignored. If an object has duplicate keys, the last value wins;
    see :func:`allow_duplicate_keys`.
    """
    allow_duplicate_keys(df.sparkSession)
    return df.withColumn(col_name, F.try_parse_json(text))


def with_single_json_value(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Like :func:`with_first_json_value`, but null unless ``text`` is exactly one JSON value.

    The text is wrapped in an array with its own hash appended as a sentinel. The sentinel only
    parses as the second element if there is no trailing content after the value.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(col_name, "$[1]", "bigint") == sentinel
    return with_first_json_value(df, col_name, wrapped_json).withColumn(
        col_name,
        F.when(is_single_value, F.try_variant_get(col_name, "$[0]", "variant")),
    )


def json_object_to_map(value: Column | str) -> Column:
    """Convert a JSON object to a map for ASCII key lookups; return null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def explode_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode the valid JSON object in ``text`` into ``field_name`` and ``field_value`` rows.

    Duplicate keys produce a single row with the last value.
    """
    allow_duplicate_keys(df.sparkSession)
    has_later_duplicate = (
        "array_contains(slice(_names, _place + 2, size(_names)), field_name)"
    )
    return (
        df.withColumn("_sent", F.from_json(text, "map<string,variant>"))
        .selectExpr("*", "map_keys(_sent) AS _names")
        .selectExpr("*", "size(array_distinct(_names)) < size(_names) AS _repeats")
        .selectExpr("*", "posexplode(_sent) AS (_place, field_name, field_value)")
        .where(f"if(_repeats, NOT {has_later_duplicate}, true)")
        .select(*df.columns, "field_name", "field_value")
    )


def json_quote_sql(text_sql: str) -> str:
    """Return a SQL expression that encodes ``text_sql`` as a JSON string."""
    return f"btrim(to_json(array({text_sql})), '[]')"


def json_type(col_name: str) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null' (also for missing values)."""
    return F.expr(json_type_sql(col_name))


def json_type_sql(value_sql: str) -> str:
    """Return :func:`json_type` as a SQL string, for use inside a larger expression."""
    return f"""
        coalesce(
            try_element_at(
                map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
                    'ARRAY', 'array', 'OBJECT', 'object'),
                substring_index(coalesce(schema_of_variant({value_sql}), 'VOID'), '<', 1)
            ),
            'number'
        )"""


def is_integer(value: Column | str) -> Column:
    """Return true for a JSON number that has no fraction or exponent and fits in 64 bits."""
    return F.schema_of_variant(value) == "BIGINT"
