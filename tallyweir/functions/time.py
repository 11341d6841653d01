"""Time arithmetic on epoch microseconds, so results do not depend on the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The Unix epoch (1970-01-01) was a Thursday.
_EPOCH_TO_MONDAY = timedelta(days=4)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_to_datetime(epoch_micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        microseconds=epoch_micros
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(number: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(period))


def floor_time(ts: Column | str, period: timedelta) -> Column:
    """Round ``ts`` down to an epoch-aligned multiple of ``period``."""
    return F.timestamp_micros(period_index(ts, period) * to_micros(period))


def ceil_time(ts: Column | str, period: timedelta) -> Column:
    """Round ``ts`` up to an epoch-aligned multiple of ``period``."""
    return F.timestamp_micros(
        -floor_div(-F.unix_micros(ts), to_micros(period)) * to_micros(period)
    )


def week_start(ts: Column | str) -> Column:
    """Return Monday 00:00 UTC of the week containing ``ts``."""
    return shift_timestamp(
        floor_time(shift_timestamp(ts, -_EPOCH_TO_MONDAY), WEEK), _EPOCH_TO_MONDAY
    )


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_micros(unit))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(period_index(ts, HOUR), F.lit(24))


def two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
