"""An archive of the topic that expires messages with the same time-based retention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.numbers import zero_if_null
from tallyweir.functions.time import DAY, to_micros, utc_date
from tallyweir.sinks.table import Load, Table
from tallyweir.sources.tables import TOPIC_MESSAGES
from tallyweir.workspace import materialize

RETENTION = timedelta(days=7)

_EPOCH = date(1970, 1, 1)


class TopicArchive:
    """The topic's messages, partitioned by arrival day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, TOPIC_MESSAGES.schema, utc_date("arrived_ts"))

    def add(self, messages: DataFrame, load: Load | None = None) -> None:
        self.table.append(messages, load)

    def expire(self, retention: timedelta = RETENTION) -> DataFrame:
        """Delete messages that arrived more than ``retention`` before the latest one.

        Fully expired day partitions are dropped, and only the cutoff day is rewritten.
        Returns the ``deleted`` and ``kept`` message counts per topic partition.
        """
        days = self.table.partitions()
        latest_us = (
            self.table.read(days[-1:])
            .agg(F.unix_micros(F.max("arrived_ts")))
            .first()[0]
        )
        cutoff_us = (latest_us or 0) - to_micros(retention)
        cutoff_day = str(_EPOCH + cutoff_us // to_micros(DAY) * DAY)
        affected_days = [day for day in days if day <= cutoff_day]
        is_expired = F.expr(f"arrived_ts < timestamp_micros({cutoff_us})")

        deleted_stats = materialize(
            self.table.read(affected_days)
            .where(is_expired)
            .groupBy("partition_no")
            .agg(
                F.count("*").alias("deleted"),
                F.sum(F.octet_length("payload")).alias("bytes"),
            ),
            "deleted",
        )
        if not deleted_stats.isEmpty():
            self.table.replace(
                self.table.read([cutoff_day]).where(~is_expired), affected_days
            )
            self.table.drop_superseded()

        retained_stats = (
            self.table.read()
            .groupBy("partition_no")
            .agg(
                F.count("*").alias("kept"),
                F.min("offset_no").alias("first_kept_offset"),
            )
        )
        return deleted_stats.join(retained_stats, "partition_no", "full").select(
            "partition_no",
            zero_if_null("deleted").alias("deleted"),
            zero_if_null("kept").alias("kept"),
            zero_if_null("bytes").alias("deleted_bytes"),
            "first_kept_offset",
        )
