"""Scratch directories on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyweir.filesystem import FileSystem
from tallyweir.session import default_settings, is_local
from tallyweir.sinks.parquet import store

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Concurrent writers let a task write a few partitions without sorting by the partition column.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would be
    invisible to the other machines, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweir-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also gives the optimizer accurate size statistics.
    """
    return store(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def staged(
    df: DataFrame,
    label: str,
    read_session: SparkSession | None = None,
    split_by: str | None = None,
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staged copy when the context exits.

    The copy is read with ``read_session``, which defaults to the session of ``df``. ``split_by``
    is a low-cardinality column to partition by, so filters on it benefit from partition pruning.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, label)
    try:
        with default_settings(
            df.sparkSession, _UNSORTED_WRITE_CONF if split_by else {}
        ):
            df.write.parquet(path, partitionBy=split_by)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        FileSystem(spark, path).remove_folder(path)
