"""An exact prefix filter for probability Jaccard similarity.

Shingles are sorted in a global order, rarest first, so everything before the first shingle two
texts share is unshared. Define a text's *odds* at a shingle as the preceding weight divided by the
remaining weight. Merging all shared shingles into one can only increase the similarity, so it is at
most ``1 / (1 + odds + other odds)``. Similar texts therefore share a shingle at which both have low
odds, while texts that only share a template do not. See Xiao et al., "Efficient similarity joins
for near duplicate detection", 2008, for the unweighted case.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.probminhash import Shingles, compute_shingle_weights
from tallyweir.llm.texts import map_texts
from tallyweir.workspace import materialize

_ROUNDING_TOLERANCE = 1e-6


def build_prefix_buckets(
    texts_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Assign ``(id, load, text)`` rows to buckets so that any two similar texts share a bucket.

    Returns ``bucket``, ``id``, ``load`` and the bucket's ``anchor``: the member with the lowest
    odds, which is the most likely match for the others. Shingles are sorted only within each text.
    """
    max_odds = 1 / threshold - 1 + _ROUNDING_TOLERANCE
    features_df = texts_df.select(
        "id", "load", _extract_weighted_shingles("text", width).alias("it")
    )
    features_df = materialize(features_df.select("id", "load", "it.*"), "shingles")
    shingles_df = features_df.select("id", "digest", F.inline("shingles"))
    doc_freq_df = (
        shingles_df.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )

    # Shingles unique to one text sort first and cannot match, so only the suffix weight is summed.
    frequency_window = Window.partitionBy("id", "digest").orderBy(
        F.desc("holders"), "bucket"
    )
    suffix_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefixes_df = materialize(
        shingles_df.join(materialize(doc_freq_df, "holders"), "bucket")
        .withColumns(
            {
                "rest": F.sum("weight").over(suffix_window),
                "left": F.row_number().over(suffix_window),
            }
        )
        .join(features_df.drop("shingles"), ["id", "digest"])
        .withColumn("odds", F.expr("total / rest - 1"))
        .where(F.col("odds") <= max_odds)
        .selectExpr(
            "bucket", "id", "load", "odds", "left", "size", "total - size AS surplus"
        ),
        "prefixes",
    )
    bucket_stats_df = prefixes_df.groupBy("bucket").agg(
        F.min(F.struct("odds", "id")).alias("best"),
        F.min("size").alias("least_size"),
        F.max("surplus").alias("most_surplus"),
        F.count("*").alias("members"),
    )
    # Lower bound on a matching text's odds: it shares at most the remaining shingles, and each of
    # its other shingles has a weight of at least 1.
    min_match_odds = F.expr(
        "greatest(best.odds, (least_size - left) / (left + most_surplus))"
    )
    return (
        prefixes_df.join(
            materialize(bucket_stats_df.where("members > 1"), "anchors"), "bucket"
        )
        .where(F.col("odds") + min_match_odds <= max_odds)
        .selectExpr("bucket", "id", "load", "best.id AS anchor")
    )


def _extract_weighted_shingles(text: str, width: int) -> Column:
    """Return a struct of a text's weighted shingles, their count and total weight, and a digest.

    The digest distinguishes different texts that have the same id.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, width)
        weights = compute_shingle_weights(shingles.counts)
        bounds = shingles.bounds
        buckets = shingles.hashes.view(np.int64)
        shingle_structs = pa.StructArray.from_arrays(
            [buckets, weights], ["bucket", "weight"]
        )
        fields = {
            "digest": shingles.digests()[0],
            "size": np.diff(bounds),
            "total": np.add.reduceat(weights, bounds[:-1]),
            "shingles": pa.ListArray.from_arrays(
                bounds.astype(np.int32), shingle_structs
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    shingles_ddl = "shingles array<struct<bucket: bigint, weight: double>>"
    return map_texts(
        shingle_batch, f"digest bigint, size bigint, total double, {shingles_ddl}", text
    )
