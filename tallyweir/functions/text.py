"""String helpers for payloads, lines, directory names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.time import (
    MINUTE,
    SECOND,
    period_index,
    two_digits,
    utc_date,
    utc_hour,
)

# Downstream consumers match on these exact strings.
DISPLAY_USER_LABEL = "User: "
DISPLAY_TOTAL_LABEL = " / counter: "
RUN_TITLE = "Error handling with Prometheus and S3 at "


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(raw.cast("string"))


def split_lines(text: Column) -> Column:
    """Split text into lines on LF only. The trailing LF is optional; empty text has no lines."""
    parts = F.split(text, "\n")
    return F.slice(parts, 1, line_count(text).cast("int"))


def line_count(text: Column) -> Column:
    """Count the lines that :func:`split_lines` would return, without building the array."""
    newline_count = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"), F.lit(""))
    )
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    return newline_count.cast("bigint") + has_unterminated_line.cast("bigint")


def hour_bucket(ts: Column | str) -> Column:
    """Return the hourly output directory name, ``yyyy-MM-dd--HH`` in UTC."""
    return F.concat(utc_date(ts).cast("string"), F.lit("--"), two_digits(utc_hour(ts)))


def format_total_json(user_name: Column, total: Column) -> Column:
    """The published form of a total: ``{"user":"ada","total":8}``."""
    return F.to_json(F.struct(user_name.alias("user"), total.alias("total")))


def format_correction_json(
    window_start: Column, user_name: Column, total: Column
) -> Column:
    """Format a corrected total as JSON, with the UTC window start to identify the total it replaces."""
    fields = (
        window_start.alias("window_start"),
        user_name.alias("user"),
        total.alias("total"),
    )
    return F.to_json(F.struct(*fields), {"timeZone": "UTC"})


def format_total_display(user_name: Column, total: Column) -> Column:
    """Format a total for display: ``User: ada / counter: 8``."""
    return F.concat(
        F.lit(DISPLAY_USER_LABEL),
        user_name,
        F.lit(DISPLAY_TOTAL_LABEL),
        total.cast("string"),
    )


def run_name(submitted_ts: Column | str, title: str = RUN_TITLE) -> Column:
    """Return ``title`` followed by the submission time, e.g. ``Sun Mar 02 07:05:09 UTC 2025``."""
    day = utc_date(submitted_ts)
    minute, second = (
        F.pmod(period_index(submitted_ts, unit), F.lit(60)) for unit in (MINUTE, SECOND)
    )
    time_of_day = F.concat_ws(
        ":", *map(two_digits, (utc_hour(submitted_ts), minute, second))
    )
    return F.concat(
        F.lit(title),
        F.date_format(day, "EEE MMM dd "),
        time_of_day,
        F.date_format(day, " 'UTC' yyyy"),
    )
