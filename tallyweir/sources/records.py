"""Batch sources of text records with the ``input_records`` schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def records_from_values(
    spark: SparkSession, values: Sequence[str | None], job_id: str
) -> DataFrame:
    """Create records from a small list of values, for testing a routing policy."""
    values_array = F.array(*[F.lit(value) for value in values]).cast("array<string>")
    indexed_df = spark.range(1).select(
        F.posexplode(values_array).alias("record_id", "record_text")
    )
    return _as_records(indexed_df, job_id)


def records_from_text(spark: SparkSession, path: str, job_id: str) -> DataFrame:
    """Read the text files under ``path`` as one record per line."""
    lines_df = spark.read.text(path, lineSep="\n").withColumnRenamed(
        "value", "record_text"
    )
    return _as_records(
        lines_df.withColumn("record_id", F.monotonically_increasing_id()), job_id
    )


def _as_records(df: DataFrame, job_id: str) -> DataFrame:
    """Add the job ID, task ID 0 and a literal read timestamp that is stable on recomputation."""
    now_micros = (
        df.sparkSession.range(1).select(F.unix_micros(F.current_timestamp())).first()[0]
    )
    return df.select(
        F.col("record_id").cast("bigint"),
        F.lit(job_id).alias("job_id"),
        F.lit(0).cast("bigint").alias("task_id"),
        F.timestamp_micros(F.lit(now_micros)).alias("read_ts"),
        "record_text",
    )
