"""Daily totals per user, updated incrementally as late events arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.time import DAY, micros_to_datetime, to_micros, period_index
from tallyweir.jobs.event_store import event_table
from tallyweir.operators.decode import MESSAGE_ID_COLUMNS, decode_valid_events
from tallyweir.operators.totals import add_daily_totals, compute_totals_by_event_day
from tallyweir.sinks.table import Load, Table

_WRITER_ID = "load_day"


class DailyTotals:
    """A table with one row per event day and user, loaded in ascending order of arrival.

    Complete arrival days are merged permanently. Events from incomplete days are deduplicated,
    buffered in a separate pending table, and added to the totals at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "event_day date, user_name string, total bigint, events bigint, loads bigint, "
            "last_load_day date",
            F.col("event_day"),
        )
        self._waiting = event_table(spark, f"{path}/waiting")

    def merge(self, messages: DataFrame, complete_through: date | None = None) -> None:
        """Merge a batch of messages, which may repeat or continue the previous batch.

        ``complete_through`` is the watermark: the last arrival day that will get no more messages.
        It defaults to the day before the batch's latest arrival. The watermark is committed with
        the totals, and messages up to it are skipped from then on, so neither a restart nor an
        overlapping batch can count an event twice.
        """
        messages = self._unmerged(messages)
        pending = self._unmerged(self._waiting.read())
        if complete_through:
            watermark_day = (complete_through - date(1970, 1, 1)).days
        else:
            watermark_day = messages.agg(
                period_index(F.max("arrived_ts"), DAY) - 1
            ).first()[0]
        if watermark_day is None:
            return
        new_events = decode_valid_events(messages).select(pending.columns)
        new_events = new_events.join(pending, list(MESSAGE_ID_COLUMNS), "left_anti")
        is_pending = _arrived_after_day(watermark_day)
        changes = compute_totals_by_event_day(
            new_events.unionByName(pending).where(~is_pending)
        )
        self.table.merge(changes, add_daily_totals, Load(_WRITER_ID, watermark_day))
        self._waiting.append(new_events.where(is_pending))

        last_merged_day = str(
            micros_to_datetime(self.table.position(_WRITER_ID) * to_micros(DAY)).date()
        )
        if merged_days := [
            day for day in self._waiting.partitions() if day <= last_merged_day
        ]:
            self._waiting.replace(pending.limit(0), merged_days)
            self._waiting.drop_superseded()

    def read(self) -> DataFrame:
        if not self._waiting.partitions():
            return self.table.read()
        pending_totals = compute_totals_by_event_day(
            self._unmerged(self._waiting.read())
        )
        return add_daily_totals(self.table.read().unionByName(pending_totals))

    def _unmerged(self, df: DataFrame) -> DataFrame:
        watermark_day = self.table.position(_WRITER_ID)
        return (
            df if watermark_day is None else df.where(_arrived_after_day(watermark_day))
        )


def _arrived_after_day(epoch_day: int) -> Column:
    return F.expr(f"arrived_ts >= timestamp_seconds({(epoch_day + 1) * 86_400})")
