"""Queries over topic messages: decoding, rejects, ingestion, retention and partition health."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.text import decode_utf8
from tallyweir.jobs.event_store import EventStore, quarantine_table
from tallyweir.jobs.retention import TopicArchive
from tallyweir.operators import decode, partitions, rejects, sketches
from tallyweir.operators.decode import MESSAGE_ID_COLUMNS
from tallyweir.operators.records import RecordType, decode_records, with_causes
from tallyweir.sinks.parquet import store
from tallyweir.sources.increments import split_by_time
from tallyweir.sources.tables import CONSUMER_COMMITS, TOPIC_MESSAGES
from tallyweir.workspace import materialize, new_scratch_path

# Event schema with the additional fields that newer producers send and a wider counter type.
EXTENDED_EVENT = RecordType(
    "user string, counter bigint, unit string, source string, "
    "meta struct<retry: boolean, tags: array<string>>",
    required=["user"],
    defaults={"counter": 0},
)


def value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload as UTF-8 text."""
    messages = TOPIC_MESSAGES.load(spark, data_dir)
    return messages.select(*MESSAGE_ID_COLUMNS, decode_utf8("payload").alias("text"))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event, or report its rejection reason."""
    return _load_decoded_messages(spark, data_dir).select(
        *MESSAGE_ID_COLUMNS, "reason", "user_name", "counter"
    )


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the messages that decode to valid events."""
    events = decode.decode_valid_events(TOPIC_MESSAGES.load(spark, data_dir))
    return events.select(*MESSAGE_ID_COLUMNS, "arrived_ts", "user_name", "counter")


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail to decode and return them with their reason and payload text."""
    quarantine = quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    quarantine.append(
        decode.get_rejected_messages(TOPIC_MESSAGES.load(spark, data_dir))
    )
    return decode.format_rejects(quarantine.read())


def reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of each rejected message's invalid field or JSON parse error location."""
    rejected = decode.get_rejected_messages(TOPIC_MESSAGES.load(spark, data_dir))
    causes = with_causes(
        rejected.select(*MESSAGE_ID_COLUMNS, "reason", "payload"),
        RecordType.of_events(),
    )
    return store(causes.drop("payload"), new_scratch_path(spark, "reject-report"))


def decode_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decode each message with the extended event schema and flatten its nested fields."""
    return decode_records(
        TOPIC_MESSAGES.load(spark, data_dir), EXTENDED_EVENT
    ).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "reason",
        "record.user AS user_name",
        "record.counter",
        "record.unit",
        "record.source",
        "record.meta.retry",
        "array_size(record.meta.tags) AS tag_count",
        "array_join(record.meta.tags, ',') AS tags",
    )


def reject_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected messages per hour and partition, broken down by reason."""
    return rejects.compute_hourly_reject_rates(_load_decoded_messages(spark, data_dir))


def reject_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each hour's reject rate deviates from the baseline."""
    return rejects.score_reject_spikes(_load_decoded_messages(spark, data_dir))


def reject_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of twenty rejected messages per day and reason."""
    rejected = decode.get_rejected_messages(TOPIC_MESSAGES.load(spark, data_dir))
    return rejects.sample_rejects(
        materialize(rejected.drop("sent_ts", "msg_key"), "rejects")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in payloads, and when each was first seen."""
    return rejects.profile_payload_fields(_load_decoded_messages(spark, data_dir))


def event_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events and rejects into date-partitioned tables in overlapping increments, then summarize."""
    event_store = EventStore(spark, new_scratch_path(spark, "event-store"))
    for increment in split_by_time(
        TOPIC_MESSAGES.load(spark, data_dir), "arrived_ts", 2, overlap=6
    ):
        event_store.load(increment)
    return event_store.summary()


def event_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, apply seven-day retention and report the result per partition."""
    archive = TopicArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(TOPIC_MESSAGES.load(spark, data_dir))
    return archive.expire()


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew across partitions and identify the hottest key in each."""
    return partitions.partition_skew(TOPIC_MESSAGES.load(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from each partition."""
    return partitions.find_offset_gaps(TOPIC_MESSAGES.load(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every commit."""
    commits = CONSUMER_COMMITS.load(spark, data_dir)
    return partitions.consumer_lag(commits, TOPIC_MESSAGES.load(spark, data_dir))


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset rewinds that caused a consumer group to double-count messages."""
    return partitions.find_consumer_rewinds(CONSUMER_COMMITS.load(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the send-to-arrival delay per day and partition."""
    return sketches.estimate_delay_quantiles(TOPIC_MESSAGES.load(spark, data_dir))


def _load_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_messages(TOPIC_MESSAGES.load(spark, data_dir))
