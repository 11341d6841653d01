"""Validate text records and derive a route, an output line and an audit log entry for each.

These are projections, so they also work on streaming DataFrames. A record that fails validation
or its transform goes to the error route and never fails the job.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.text import hour_bucket

DATA_ROUTE = "data"
ERROR_ROUTE = "errors"

# The value that the default rule rejects, and the text used in output lines and log entries.
INVALID_MARKER = "INVALID"
NULL_TEXT = "null"
DATA_PREFIX = "Processed: "
ERROR_PREFIX = "Invalid Row: "
PASSED_MESSAGE = "Row '%s' processed successfully"
FAILED_MESSAGE = "Processing Row '%s' failed"

# The steps at which a record can fail.
VALIDATION_STEP = "validation"
TRANSFORM_STEP = "transform"

TASK_KEYS = ("job_id", "task_id")
AUDIT_SCHEMA = (
    "record_id bigint, job_id string, task_id bigint, logged_ts timestamp, level string, "
    "message string"
)
# Additional audit log columns required to rebuild the output lines from the log.
OUTCOME_COLUMNS = ("failed_at", "result")
COUNTERS_SCHEMA = (
    "job_id string, task_id bigint, success_counter bigint, error_counter bigint"
)

# A predicate on a record's text.
Rule = Callable[[Column], Column]
# A transformation of a record's text. Returns null on failure, like Spark's ``try_`` functions.
Transform = Callable[[Column], Column]

# Named rules for :func:`apply_rules`; each predicate is true when a record violates the rule.
STRICT_RULES: Mapping[str, Rule] = {
    "missing": lambda text: text.isNull(),
    "blank": lambda text: text.rlike(r"\A[ \t\r\n]*+\z"),
    "marker": lambda text: text.rlike(
        rf"(?i)\A[ \t\r\n]*+{INVALID_MARKER}[ \t\r\n]*+\z"
    ),
    "line_break": lambda text: text.contains("\r") | text.contains("\n"),
}


def is_not_marker(text: Column) -> Column:
    return text != INVALID_MARKER


@dataclass(frozen=True)
class RoutingPolicy:
    """The validation rule, and the line prefix and optional transform for each route.

    A record succeeds only if ``is_valid`` is true and ``on_success`` returns a non-null result,
    which follows the prefix in its output line. ``on_error`` receives the original text of failed
    records; if it also fails, or a route has no transform, the line uses the original text. Each
    transform only sees records on its own route. For transforms written in Python, see
    :mod:`tallyweir.functions.transforms`.
    """

    is_valid: Rule = is_not_marker
    data_prefix: str = DATA_PREFIX
    error_prefix: str = ERROR_PREFIX
    on_success: Transform | None = None
    on_error: Transform | None = None

    def prefix_of(self, route: Column) -> Column:
        return F.when(route == DATA_ROUTE, self.data_prefix).otherwise(
            self.error_prefix
        )


DEFAULT_POLICY = RoutingPolicy()


def validate_records(
    records: DataFrame, policy: RoutingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``route``, ``failed_at`` (the failed step, if any) and the transform's ``result``.

    ``result`` is null when the output line should use the original text.
    """
    text = F.col("record_text")
    failed_at = F.col("failed_at")

    def apply_transform(transform: Transform, condition: Column) -> Column:
        # Spark evaluates Python UDFs outside the enclosing condition, so guard the argument too.
        return F.when(condition, transform(F.when(condition, text)).cast("string"))

    validation_failure = F.when(policy.is_valid(text), None).otherwise(VALIDATION_STEP)
    df = records.withColumns(
        {"failed_at": validation_failure, "result": F.lit(None).cast("string")}
    )
    if policy.on_success:
        df = df.withColumn(
            "result", apply_transform(policy.on_success, failed_at.isNull())
        )
        transform_failure = F.when(F.col("result").isNull(), TRANSFORM_STEP)
        df = df.withColumn("failed_at", F.coalesce(failed_at, transform_failure))
    if policy.on_error:
        fallback = apply_transform(policy.on_error, failed_at.isNotNull())
        df = df.withColumn("result", F.coalesce("result", fallback))
    return df.withColumn(
        "route", F.when(failed_at.isNull(), DATA_ROUTE).otherwise(ERROR_ROUTE)
    )


def route_records(
    records: DataFrame, policy: RoutingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Validate records, then add the hourly ``bucket`` of ``read_ts`` and the output ``line``."""
    return with_output_lines(validate_records(records, policy), policy)


def with_output_lines(
    validated: DataFrame, policy: RoutingPolicy = DEFAULT_POLICY
) -> DataFrame:
    line = F.concat(
        policy.prefix_of(F.col("route")), F.coalesce("result", _printable_text())
    )
    return validated.withColumns({"bucket": hour_bucket("read_ts"), "line": line})


def build_audit_trail(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one log entry per validated record: INFO if it passed, ERROR otherwise."""
    passed = F.col("route") == DATA_ROUTE

    def format_message(template: str) -> Column:
        prefix, suffix = template.split("%s")
        return F.concat(F.lit(prefix), _printable_text(), F.lit(suffix))

    return validated.select(
        "record_id",
        *TASK_KEYS,
        F.col("read_ts").alias("logged_ts"),
        F.when(passed, "INFO").otherwise("ERROR").alias("level"),
        F.when(passed, format_message(PASSED_MESSAGE))
        .otherwise(format_message(FAILED_MESSAGE))
        .alias("message"),
        *extra_columns,
    )


def with_logged_route(entries: DataFrame) -> DataFrame:
    """Add each audit entry's ``route``, derived from its log level."""
    return entries.withColumn(
        "route", F.expr(f"if(level = 'INFO', '{DATA_ROUTE}', '{ERROR_ROUTE}')")
    )


def route_audit_entries(
    entries: DataFrame, policy: RoutingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``route``, ``bucket`` and ``line`` to audit entries that include ``OUTCOME_COLUMNS``."""
    # Slice bytes rather than characters so that invalid UTF-8 is recovered unchanged.
    message_bytes = F.col("message").cast("binary")

    def extract_text(template: str) -> Column:
        prefix_len, suffix_len = map(len, template.split("%s"))
        return F.substring(
            message_bytes,
            prefix_len + 1,
            F.length(message_bytes) - prefix_len - suffix_len,
        ).cast("string")

    route = F.col("route")
    text = F.when(route == DATA_ROUTE, extract_text(PASSED_MESSAGE)).otherwise(
        extract_text(FAILED_MESSAGE)
    )
    record_columns = {"record_text": text, "read_ts": F.col("logged_ts")}
    return with_output_lines(
        with_logged_route(entries).withColumns(record_columns), policy
    ).drop(*record_columns)


def outcome_count_columns() -> list[Column]:
    """Return aggregate expressions that count the successes and errors in validated records."""
    return [
        F.expr(f"count_if(route = '{DATA_ROUTE}') AS success_counter"),
        F.expr(f"count_if(route = '{ERROR_ROUTE}') AS error_counter"),
    ]


def count_outcomes(
    validated: DataFrame, by: Sequence[Column | str] = TASK_KEYS
) -> DataFrame:
    """Return ``success_counter`` and ``error_counter`` per group (by default, run and task)."""
    return validated.groupBy(*by).agg(*outcome_count_columns())


def apply_rules(
    records: DataFrame,
    rules: Mapping[str, Rule] = STRICT_RULES,
    current_policy: RoutingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Route records by named validation rules and compare the result with ``current_policy``.

    Adds ``failed_rules`` (comma-separated rule names), ``route`` and ``rerouted``.
    """
    text = F.col("record_text")
    failed_rules = F.concat_ws(
        ",", *[F.when(is_violated(text), name) for name, is_violated in rules.items()]
    )
    return (
        validate_records(records, current_policy)
        .select(
            *records.columns,
            F.col("route").alias("_current"),
            failed_rules.alias("failed_rules"),
        )
        .withColumn(
            "route", F.expr(f"if(failed_rules = '', '{DATA_ROUTE}', '{ERROR_ROUTE}')")
        )
        .withColumn("rerouted", F.col("route") != F.col("_current"))
        .drop("_current")
    )


def _printable_text() -> Column:
    return F.coalesce("record_text", F.lit(NULL_TEXT))
