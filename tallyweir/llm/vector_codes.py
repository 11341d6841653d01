"""Product quantization to one byte per subvector, using Orchard's nearest-neighbor search.

Components are converted to integers first, so sums are exact and results are independent of
partitioning. Training uses every vector: each task emits one partial sum per centroid, and only
the codebooks are collected to the driver. Vectors are never shuffled.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.orchard import OrchardIndex
from tallyweir.llm.shipping import ship_library
from tallyweir.llm.texts import to_binary_array


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for ``parts`` codebooks, one per subspace. A component ``x`` maps to ``floor(scale * x)``."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self):
        if not 1 <= self.entries <= 256 or self.parts < 1:
            raise ValueError("There must be at least one part, and 1 to 256 entries")


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids for vectors of length ``dimensions``, indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    dimensions: int
    scale: int

    def sha256(self) -> str:
        """Return the digest of all centroid components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Split non-null vectors into integer subvectors, indexed by (subspace, vector, component)."""
        num_subspaces, _, sub_dim = self.entries.shape
        limit = math.isqrt(2**59 // max(self.dimensions, 1))
        shape = len(vectors) - vectors.null_count, self.dimensions
        values = vectors.flatten().to_numpy().astype(np.float64).reshape(shape)
        scaled = np.floor(
            np.clip(values, -limit / self.scale, limit / self.scale) * self.scale
        )
        padded = np.pad(
            scaled.astype(np.int64),
            ((0, 0), (0, num_subspaces * sub_dim - self.dimensions)),
        )
        return np.ascontiguousarray(
            padded.reshape(len(padded), num_subspaces, sub_dim).swapaxes(0, 1)
        )


def is_finite(vector: Column | str) -> Column:
    """Return whether all components of a vector are finite. The result is never null."""
    # NaN compares greater than any other number, and array_max and array_min skip nulls.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector), F.lit(0.0))
    # Without a match, array_contains returns null if and only if the array or an element is null.
    has_no_null = F.array_contains(vector, F.lit(math.nan).cast("float")).isNotNull()
    return has_no_null & (max_abs < math.inf)


def train_codebooks(
    vectors: DataFrame,
    config: QuantizationConfig = QuantizationConfig(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train one codebook per subspace with k-means, seeded by the vectors with the smallest keys.

    Means are rounded down, and the centroid of an empty cluster is unchanged. Only finite vectors
    of the most common length are used, with ties going to the shortest length. Duplicate rows each
    count; null keys sort last and equal keys are ordered by vector. Too few vectors give smaller
    codebooks, and no vectors give empty ones. Vectors are zero-padded if their length is not a
    multiple of the number of subspaces. Components are clipped so that squared distances cannot
    overflow 64 bits; the limit is about 90,000 for the default scale and 64 dimensions.
    """
    ship_library(vectors.sparkSession)
    valid_df = vectors.select(
        F.col(key_col).alias("key"), F.col(vector_col).alias("vector")
    )
    valid_df = valid_df.where(is_finite("vector"))
    dimensions = (
        valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    valid_df = valid_df.where(F.size("vector") == dimensions)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("key"), "vector")
        .limit(config.entries)
        .toArrow()
    )

    shape = config.parts, 0, math.ceil(dimensions / config.parts)
    codebooks = Codebooks(np.empty(shape, np.int64), dimensions, config.scale)
    codebooks = replace(
        codebooks, entries=codebooks.parts_of(seeds["vector"].combine_chunks())
    )
    for _ in range(config.rounds if codebooks.entries.size else 0):
        codebooks = _run_lloyd_iteration(codebooks, valid_df.select("vector"))
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one byte per subvector) and its squared integer ``error``.

    Ties go to the first centroid. Both columns are null if the vector is null, is not finite or
    does not match the codebooks' dimensions, and for every row if the codebooks are empty.
    """
    ship_library(vectors.sparkSession)
    num_subspaces, num_centroids, _ = codebooks.entries.shape
    if not num_centroids:
        null_columns = {"code": F.expr("binary(NULL)"), "error": F.expr("bigint(NULL)")}
        return vectors.withColumns(null_columns)

    @F.arrow_udf("code binary, error bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = [OrchardIndex(centroids) for centroids in codebooks.entries]
        for batch in batches:
            matches = [
                index.nearest(points)
                for index, points in zip(indexes, codebooks.parts_of(batch))
            ]
            is_null = batch.is_null().to_numpy(zero_copy_only=False)
            codes = np.zeros((len(batch), num_subspaces), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            codes[~is_null] = np.stack([nearest.entry for nearest in matches], axis=1)
            errors[~is_null] = sum(nearest.distance for nearest in matches)
            fields = (
                to_binary_array(
                    codes.ravel(), np.arange(len(batch) + 1) * num_subspaces
                ),
                errors,
            )
            yield pa.StructArray.from_arrays(
                fields, ["code", "error"], mask=batch.is_null()
            )

    valid_vector = F.when(
        is_finite(vector_col) & (F.size(vector_col) == codebooks.dimensions),
        F.col(vector_col),
    )
    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and repeat the search.
    encoded = vectors.withColumn("code", encode.asNondeterministic()(valid_vector))
    return encoded.withColumns(
        {"code": F.col("code.code"), "error": F.col("code.error")}
    )


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, in the original units. A null code gives null."""
    unscaled_centroids = (codebooks.entries + 0.5) / codebooks.scale
    subvectors = []
    for subspace, centroids in enumerate(unscaled_centroids):
        lookup_table = F.from_json(
            F.lit(str(centroids.tolist())), "array<array<float>>"
        )
        index = F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10)
        subvectors.append(F.get(lookup_table, index.cast("int")))
    return F.slice(F.concat(*subvectors), 1, codebooks.dimensions)


def _run_lloyd_iteration(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm over all vectors."""
    num_subspaces, num_centroids, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = [OrchardIndex(centroids) for centroids in codebooks.entries]
        sums = np.zeros_like(codebooks.entries)
        counts = np.zeros((num_subspaces, num_centroids), np.int64)
        for batch in batches:
            for subspace, points in enumerate(codebooks.parts_of(batch["vector"])):
                assignments = indexes[subspace].nearest(points).entry
                np.add.at(sums[subspace], assignments, points)
                counts[subspace] += np.bincount(assignments, minlength=num_centroids)
        used_slots = np.flatnonzero(counts)
        offsets = np.arange(len(used_slots) + 1, dtype=np.int32) * sub_dim
        totals = pa.ListArray.from_arrays(
            offsets, sums.reshape(-1, sub_dim)[used_slots].ravel()
        )
        yield pa.record_batch(
            {
                "slot": used_slots,
                "members": counts.ravel()[used_slots],
                "totals": totals,
            }
        )

    sum_exprs = [f"sum(cast(totals[{i}] AS decimal(20)))" for i in range(sub_dim)]
    means = (
        vectors.mapInArrow(
            compute_partial_sums, "slot bigint, members bigint, totals array<bigint>"
        )
        .groupBy("slot")
        .agg(
            F.sum("members").alias("n"),
            F.expr(f"array({', '.join(sum_exprs)}) AS totals"),
        )
        .selectExpr(
            "slot", "transform(totals, total -> (total - pmod(total, n)) DIV n)"
        )
    )
    centroids = codebooks.entries.reshape(-1, sub_dim).copy()
    for slot, mean in means.collect():
        centroids[slot] = mean
    return replace(
        codebooks, entries=centroids.reshape(num_subspaces, num_centroids, sub_dim)
    )
