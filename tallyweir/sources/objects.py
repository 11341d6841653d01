"""Read files from an object store using the ``sink_objects`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.filesystem import FileSystem
from tallyweir.functions.text import decode_utf8
from tallyweir.session import empty_dataframe
from tallyweir.sinks.lines import visible_folders
from tallyweir.sources.tables import SINK_OBJECTS


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root``, reading their contents only if the query needs them.

    Keys are relative to ``root``. ``route=data/run_id=.../bucket=...`` is normalized to
    ``data/...``, so keys are consistent across the routing job's output layouts. Incomplete runs
    are excluded.
    """
    if not (folders := visible_folders(spark, root)):
        return empty_dataframe(spark, SINK_OBJECTS.schema)
    files_df = spark.read.format("binaryFile").load(folders, recursiveFileLookup=True)
    relative_path = F.substr(
        "path", F.lit(len(FileSystem(spark, root).qualified(root)) + 2)
    )
    key = F.regexp_replace(
        relative_path, r"\Aroute=([^/]*)/(?:run_id=[^/]*/)?bucket=", "$1/"
    )
    return files_df.select(
        key.alias("object_key"),
        F.col("modificationTime").alias("modified_ts"),
        decode_utf8("content").alias("object_text"),
    )
