"""Utilities for processing Spark text columns as Arrow arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.shipping import ship_library

# Temporary arrays scale with this chunk size, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 21
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF; it must return one value per text.

    Sets a small Arrow batch size unless the session already configures one. With Spark's default,
    each task can hold several hundred megabytes of texts and results off-heap.
    """
    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(2 * CHUNK_BYTES))

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])
        # Workers are reused across tasks and would otherwise retain their largest batch's memory.
        pa.default_memory_pool().release_unused()
        return results

    return apply_in_chunks(sanitize_text(text))


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each at most ``size`` bytes plus one additional text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their bounds; value ``i`` is ``bounds[i]:bounds[i + 1]``."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from data and byte offsets; the inverse of :func:`to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the exact sum of the integers or booleans in each segment, or 0 if it is empty."""
    return np.diff(sizes_to_bounds(values)[bounds])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
