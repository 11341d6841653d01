"""Data quality reports on rejected messages: rates, spikes, field profiles and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.json import explode_json_fields, json_type
from tallyweir.functions.text import decode_utf8
from tallyweir.functions.time import HOUR, floor_time, utc_date
from tallyweir.operators.decode import (
    DEFAULT_FIELDS,
    MALFORMED,
    MESSAGE_ID_COLUMNS,
    OK,
    REJECT_REASONS,
)


def compute_hourly_reject_rates(
    decoded: DataFrame, by: Sequence[str] = ("partition_no",)
) -> DataFrame:
    """Return message counts by outcome and the ``reject_share``, per arrival hour and ``by``."""
    return (
        decoded.groupBy(floor_time("arrived_ts", HOUR).alias("hour_start"), *by)
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"count_if(reason = '{OK}') AS accepted"),
            *[
                F.expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in REJECT_REASONS
            ],
        )
        .withColumn("reject_share", F.expr("(messages - accepted) / messages"))
    )


def score_reject_spikes(decoded: DataFrame, min_messages: int = 20) -> DataFrame:
    """Score each hour's reject rate in median absolute deviations (MAD) from the median rate.

    Medians are used because the spikes themselves would skew a mean.
    """
    reason_sort_keys = ", ".join(
        f"struct(-{reason} AS n, '{reason}' AS reason)" for reason in REJECT_REASONS
    )
    # A global window is safe here: there is only one row per hour, regardless of topic size.
    global_window = Window.partitionBy()
    return (
        compute_hourly_reject_rates(decoded, by=())
        .where(F.col("messages") >= min_messages)
        .withColumn(
            "excess",
            F.col("reject_share") - F.median("reject_share").over(global_window),
        )
        .withColumn("usual_excess", F.median(F.abs("excess")).over(global_window))
        .selectExpr(
            "hour_start",
            "messages",
            "reject_share",
            "try_divide(excess, usual_excess) AS score",
            f"if(accepted < messages, least({reason_sort_keys}).reason, NULL) AS top_reason",
        )
    )


def profile_payload_fields(decoded: DataFrame) -> DataFrame:
    """Return counts and first and last arrival times per top-level field name and JSON type."""
    well_formed = decoded.where(F.col("reason") != MALFORMED)
    return (
        explode_json_fields(well_formed, decode_utf8("payload"))
        .groupBy("field_name", json_type("field_value").alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"count_if(reason <> '{OK}') AS rejected"),
            F.min("arrived_ts").alias("first_ts"),
            F.max("arrived_ts").alias("last_ts"),
        )
        .withColumn("is_known", F.col("field_name").isin(*DEFAULT_FIELDS.names))
    )


def sample_rejects(
    rejects: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of ``sample_size`` rejects per arrival day and reason.

    Messages are ranked by a hash of their ID columns. The rank filter lets Spark limit each
    partition to ``sample_size`` rows per stratum before the shuffle.
    """
    stratum_keys = ["arrival_day", "reason"]
    rejects = rejects.withColumn("arrival_day", utc_date("arrived_ts"))
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        F.xxhash64(*MESSAGE_ID_COLUMNS, F.lit(seed)), *MESSAGE_ID_COLUMNS
    )
    return (
        rejects.withColumn("draw", F.row_number().over(sample_window))
        .where(F.col("draw") <= sample_size)
        .join(
            rejects.groupBy(stratum_keys).agg(F.count("*").alias("stratum_size")),
            stratum_keys,
        )
        .select(
            *MESSAGE_ID_COLUMNS,
            *stratum_keys,
            "stratum_size",
            decode_utf8("payload").alias("raw_text"),
        )
    )
