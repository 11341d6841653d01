"""The current state of every run, kept up to date from the status change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.operators.runs import RUN_SCHEMA, get_latest_run_states, newest_version
from tallyweir.sinks.table import Table


class RunTable:
    """A table with one row per run. ``num_shards`` must not change once the table exists."""

    def __init__(self, spark: SparkSession, path: str, num_shards: int = 8):
        shard = F.pmod(F.xxhash64("job_id"), F.lit(num_shards))
        self.table = Table(spark, path, RUN_SCHEMA, shard)

    def upsert(self, statuses: DataFrame) -> None:
        """Merge status changes, keeping the highest version regardless of order or duplicates."""
        self.table.merge(get_latest_run_states(statuses), newest_version)

    def read(self) -> DataFrame:
        return self.table.read()
