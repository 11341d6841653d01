"""Decode a topic of any record type into typed records and rejects with their failure causes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.decode import OK
from tallyweir.operators.records import RecordType, decode_records, with_causes
from tallyweir.sinks.parquet import store
from tallyweir.workspace import staged


class DecodeResult(NamedTuple):
    records: DataFrame
    rejects: DataFrame


def decode_topic(
    messages: DataFrame, record_type: RecordType, output: str
) -> DecodeResult:
    """Write ``records`` and ``rejects`` under ``output``. Only rejects keep their raw payload."""
    is_valid = F.col("reason") == OK
    decoded = decode_records(messages, record_type).drop("field_name", "found_type")
    decoded = decoded.withColumn("payload", F.when(~is_valid, F.col("payload")))
    with staged(decoded, "decoded") as staged_rows:
        records = staged_rows.where(is_valid).drop("payload", "reason")
        rejects = with_causes(staged_rows.where(~is_valid).drop("record"), record_type)
        return DecodeResult(
            store(records, f"{output}/records"), store(rejects, f"{output}/rejects")
        )


def count_rejects_by_cause(rejects: DataFrame) -> DataFrame:
    """Return the ``messages`` count and first arrival time per cause, most frequent first."""
    field_path = F.regexp_replace("field_name", r"\[[0-9]+\]", "[]").alias("field_name")
    return (
        rejects.groupBy("reason", field_path, "found_type")
        .agg(F.count("*").alias("messages"), F.min("arrived_ts").alias("first_ts"))
        .orderBy(F.desc("messages"), "reason", "field_name", "found_type")
    )
