"""Decoded events and quarantined rejects, partitioned by arrival day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.numbers import zero_if_null
from tallyweir.functions.time import utc_date
from tallyweir.operators.decode import MESSAGE_ID_COLUMNS, OK, decode_messages
from tallyweir.sinks.table import Table
from tallyweir.sources.tables import TOPIC_MESSAGES
from tallyweir.workspace import staged


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of raw rejected messages and their rejection reasons."""
    return Table(
        spark, path, f"{TOPIC_MESSAGES.schema}, reason string", utc_date("arrived_ts")
    )


def event_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        "partition_no bigint, offset_no bigint, arrived_ts timestamp, sent_ts timestamp, "
        "user_name string, counter int",
        utc_date("arrived_ts"),
    )


class EventStore:
    """Stores each loaded message exactly once, in either ``events`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = event_table(spark, f"{path}/events")
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")

    def load(self, messages: DataFrame) -> None:
        """Append the messages that are not stored yet. Batches may overlap or be repeated.

        Deduplication scans only the day partitions that the batch touches. Both tables are
        checked, so a load that failed between the two writes is completed by rerunning it.
        """
        join_keys = list(MESSAGE_ID_COLUMNS)
        days = self.events.partitions_of(messages)
        existing_ids = (
            self.events.read(days)
            .select(join_keys)
            .union(self.quarantine.read(days).select(join_keys))
        )
        # Valid events are stored without payload and key, so null both out before the shuffle.
        decoded = decode_messages(messages).withColumns(
            {
                name: F.when(F.col("reason") != OK, F.col(name))
                for name in ("payload", "msg_key")
            }
        )
        with staged(
            decoded.join(existing_ids, join_keys, "left_anti").distinct(),
            "new-messages",
        ) as new_messages:
            self.events.append(new_messages.where(F.col("reason") == OK))
            self.quarantine.append(new_messages.where(F.col("reason") != OK))

    def summary(self) -> DataFrame:
        """Summarize the stored messages per arrival day and topic partition."""
        stored = self.events.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return stored.groupBy(
            utc_date("arrived_ts").alias("arrival_day"), "partition_no"
        ).agg(
            F.count("user_name").alias("events"),
            F.count("reason").alias("quarantined"),
            zero_if_null(F.sum("counter")).alias("counter_sum"),
            F.max("offset_no").alias("last_offset"),
        )
