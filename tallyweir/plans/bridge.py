"""Queries over the HTTP bridge requests that are converted into topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.operators import envelopes
from tallyweir.sinks.parquet import store
from tallyweir.sources.tables import BRIDGE_REQUESTS
from tallyweir.workspace import new_scratch_path


def envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid envelope into one message per record."""
    return envelopes.unnest_envelopes(BRIDGE_REQUESTS.load(spark, data_dir))


def bridge_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests and report the number of decodable records per request."""
    requests = BRIDGE_REQUESTS.load(spark, data_dir)
    rejected = envelopes.validate_envelopes(requests).where(
        F.col("status").isin(*envelopes.REJECTED_STATUSES)
    )
    store(rejected.distinct(), new_scratch_path(spark, "request-quarantine"))
    return envelopes.audit_requests(requests)
