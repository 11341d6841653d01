"""Helpers for reading and writing plain Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.filesystem import FileSystem
from tallyweir.session import empty_dataframe


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it has not been created yet."""
    if not FileSystem(spark, path).exists(path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)
