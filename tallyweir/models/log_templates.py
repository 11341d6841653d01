"""Log template mining, so that errors of the same kind are counted together.

Obviously variable parts are masked first, leaving few distinct masked messages ("shapes"). Among
shapes with the same logger and length, a word is treated as variable if it is much rarer at its
position than the other words in its message. A new kind of message has only rare words, so it
gets no wildcards.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.time import DAY, shift_timestamp
from tallyweir.operators.groups import with_group_aggregates
from tallyweir.workspace import materialize

WILDCARD = "<*>"

# Patterns and their placeholders, applied in this order.
_MASKS = (
    (r"(?:^[ \t]++(?:at |\.\.\. )[^\n]*+\n?+)++", " <stack> "),
    (r"\{.*", "<json>"),
    (r"'(?<!\w')(?:.*'(?!\w)|.*)", "<text>"),
    (r"[0-9a-f](?<![\w-].)[0-9a-f-]{15,}+(?!\w)", "<id>"),
    (r"(?=[-+\d])(?<![\w.])[-+]?\d++(?:[.,:]\d++)*+", "<num>"),
    (r"\s\s++|[\t\n\r]", " "),
)
# A word is variable if its message's median word occurs in at least this many times as many shapes.
_MIN_VARIANTS = 4
# A word found in at least this share of messages stays constant: the other shapes are corrupt lines.
_DOMINANT_SHARE = 0.9

_ORIGIN_COLUMNS = ("source", "level", "logger")


def extract_log_texts(entries: DataFrame) -> DataFrame:
    """Return each log entry's message, plus each exception or unstructured line in its detail."""
    messages = entries.selectExpr(
        "'log' AS source", "level", "logger", "logged_ts", "message"
    )
    # Indented lines, such as stack frames, continue the previous line.
    explode_detail = r"explode(split(detail, r'\n(?=\S)'))"
    details = entries.selectExpr("'console'", "''", "''", "logged_ts", explode_detail)
    return messages.union(details).toDF(*_ORIGIN_COLUMNS, "seen_ts", "text")


def distinct_failure_messages(statuses: DataFrame) -> DataFrame:
    """Return each run's distinct failure messages with the time they were first reported."""
    return (
        statuses.where("error_text IS NOT NULL")
        .groupBy("job_id", "error_text")
        .agg(F.min("changed_ts").alias("seen_ts"))
        .selectExpr("'failure'", "''", "''", "seen_ts", "error_text")
        .toDF(*_ORIGIN_COLUMNS, "seen_ts", "text")
    )


def mine_log_templates(texts: DataFrame, new_within: timedelta = DAY) -> DataFrame:
    """Return one row per origin and template, with counts, timestamps and the most common shape.

    ``is_new`` flags a template first seen in the last ``new_within`` of its source's history.
    """
    masked_text = F.col("text")
    for pattern, placeholder in _MASKS:
        masked_text = F.regexp_replace(masked_text, f"(?m){pattern}", placeholder)
    shapes = materialize(
        texts.groupBy(*_ORIGIN_COLUMNS, F.trim(masked_text).alias("shape"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("seen_ts").alias("first_seen_ts"),
            F.max("seen_ts").alias("last_seen_ts"),
        )
        .where("shape <> ''")
        .withColumn("shape_id", F.md5(F.to_json(F.struct(*_ORIGIN_COLUMNS, "shape")))),
        "shapes",
    )
    last_seen_by_source = shapes.groupBy("source").agg(
        F.max("last_seen_ts").alias("history_end")
    )
    return (
        shapes.join(_derive_templates(shapes), "shape_id")
        .groupBy(*_ORIGIN_COLUMNS, "template")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("shapes"),
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max("last_seen_ts").alias("last_seen_ts"),
            F.max_by("shape", F.struct("occurrences", "shape")).alias(
                "commonest_shape"
            ),
        )
        .join(last_seen_by_source, "source")
        .withColumn(
            "is_new",
            F.col("first_seen_ts") > shift_timestamp("history_end", -new_within),
        )
        .drop("history_end")
    )


def _derive_templates(shapes: DataFrame) -> DataFrame:
    """Return the ``template`` for each ``shape_id``."""
    words = shapes.withColumn("words", F.split("shape", " ")).selectExpr(
        "shape_id",
        "occurrences",
        *_ORIGIN_COLUMNS,
        "size(words) AS length",
        "posexplode(words) AS (position, word)",
    )
    words_with_counts = with_group_aggregates(
        words,
        [*_ORIGIN_COLUMNS, "length", "position", "word"],
        spread_by="shape_id",
        shapes=(F.sum, F.lit(1)),
        messages=(F.sum, "occurrences"),
    )
    is_variable = (
        f"it.shapes * {_MIN_VARIANTS} <= typical_shapes "
        f"AND it.messages < {_DOMINANT_SHARE} * typical_messages"
    )
    word_or_wildcard = f"if({is_variable}, '{WILDCARD}', it.word)"
    median_expr = "sort_array(words.{0})[(size(words) - 1) DIV 2] AS typical_{0}"
    return (
        words_with_counts.groupBy("shape_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, word, shapes, messages))) AS words"
            )
        )
        .selectExpr("*", median_expr.format("shapes"), median_expr.format("messages"))
        .selectExpr(
            "shape_id",
            f"array_join(transform(words, it -> {word_or_wildcard}), ' ') AS template",
        )
    )
