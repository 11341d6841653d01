"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two documents that share a signature band get an edge if the exact probability Jaccard similarity of
their weighted shingles meets the threshold. A cluster (equivalence class) is a connected component
of these verified edges. Bucket sizes are not capped, and a bucket's pairs are never materialized:

1. Documents with identical shingles are linked to the one with the lowest key and then set aside.
2. Each bucket member is verified against the bucket's anchor, its first document. This takes linear
   time and connects most of any group of duplicates.
3. Buckets that still span several clusters typically hold documents that share a template. Their
   members are rebucketed by their rarest shingles (prefix filtering), which separates such documents
   without losing any similar pair, and are verified against the new anchors.
4. If a new bucket still spans several clusters, documents outside the largest one are compared with
   all others, in tiles of bounded size that are distributed across executors.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.prefilter import anti_join, prefilter_by_keys, semi_join
from tallyweir.llm.probminhash import SLOT_TYPE, Shingles, probability_jaccard
from tallyweir.llm.rare_shingles import build_prefix_buckets
from tallyweir.llm.texts import to_binary_array, map_texts, sanitize_text
from tallyweir.operators.graph import connected_components
from tallyweir.workspace import materialize

# For tile sizing, a document's load is 1, plus 1 for every this many shingles.
_SHINGLES_PER_LOAD_UNIT = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, banding misses 1 in 17,000 pairs exactly at the threshold, and 1 in four
    million at 0.85. ``block`` is the approximate maximum number of documents per side of a tile.
    Within a tile, a pair is skipped if its signature agreement is more than ``screen`` standard
    deviations below that expected at the threshold; use ``math.inf`` to verify every pair.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block: int = 256
    screen: float = 5.0

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        expected = self.slots * self.threshold
        return max(
            0.0, expected - self.screen * math.sqrt(expected * (1 - self.threshold))
        )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer ``key`` with ``class_id`` (its cluster's lowest key) and ``is_kept``.

    Matching ignores case and whitespace. Texts shorter than one shingle match only texts with the
    same words, and all empty and null texts form one cluster. Rows with a null key are ignored.
    Rows that share a key are treated as one document, which can match through any of its texts.
    """
    texts = _select_texts(docs, key, text)
    keys = texts.select("id").distinct()
    return keys.join(_find_linked_clusters(texts, config), "id", "left").select(
        F.col("id").alias(key),
        F.coalesce("class_id", "id").alias("class_id"),
        F.expr("class_id IS NULL OR class_id = id AS is_kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest key in each cluster and all its columns.

    Rows with a null key are retained, as are all rows that share a retained key.
    """
    duplicates = _find_linked_clusters(_select_texts(docs, key, text), config).where(
        "class_id <> id"
    )
    return anti_join(docs, key, materialize(duplicates.select("id"), "dropped"))


def _select_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    texts = docs.select(
        F.col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    return texts.where("id IS NOT NULL")


def _find_linked_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``id`` and ``class_id`` for each document with at least one edge."""
    sketched = texts.select("id", _compute_sketch("text", config).alias("sketch"))
    sketches = materialize(sketched.select("id", "sketch.*"), "sketches")
    digest_groups = sketches.groupBy("digest", "check").agg(
        F.min("id").alias("a"), F.max("id").alias("z")
    )
    exact_duplicates = materialize(
        _join_skewed_groups(sketches, digest_groups.where("a < z"), ["digest", "check"])
        .where("id <> a")
        .selectExpr("a", "id AS b", "digest"),
        "copies",
    )
    unique_sketches = sketches.join(
        exact_duplicates.selectExpr("b AS id", "digest"), ["id", "digest"], "left_anti"
    )

    members = materialize(_find_candidate_buckets(unique_sketches, config), "buckets")
    candidates = materialize(
        semi_join(texts, "id", members.select("id")).distinct(), "candidates"
    )

    anchor_edges = _find_verified_edges(
        _build_anchor_tiles(members, config), candidates, config
    )
    classes = materialize(
        connected_components(anchor_edges.union(exact_duplicates.drop("digest"))),
        "classes",
    )
    unresolved = _find_unresolved_members(members.where("id <> anchor"), classes)
    unresolved = materialize(
        unresolved.groupBy("id").agg(F.max("load").alias("load")), "undecided"
    )
    if not unresolved.isEmpty():
        unresolved = materialize(candidates.join(unresolved, "id"), "candidates")
        classes = _merge_similar_clusters(unresolved, classes, config)
    class_ids = classes.groupBy("component").agg(F.min("node").alias("class_id"))
    return _join_skewed_groups(classes, class_ids, "component").selectExpr(
        "node AS id", "class_id"
    )


def _merge_similar_clusters(
    texts: DataFrame, classes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge the clusters of all similar pairs in ``texts``."""
    members = build_prefix_buckets(texts, config.shingle_words, config.threshold)
    members = materialize(_find_unresolved_members(members, classes), "buckets")
    if members.isEmpty():
        return classes
    # Materialized so that no aggregation follows the join and Spark can split a skewed anchor.
    unlinked_members = _with_cluster_label(members, classes, "anchor", "host").where(
        "label <> host"
    )
    tiles = _with_cluster_label(
        _build_anchor_tiles(materialize(unlinked_members, "strangers"), config), classes
    )
    classes = _merged(classes, _find_verified_edges(tiles, texts, config))

    members = _find_unresolved_members(members.where("id <> anchor"), classes)
    pools = materialize(members.drop("bucket").distinct(), "pools")
    if pools.isEmpty():
        return classes
    return _merged(
        classes, _find_verified_edges(_remaining_tiles(pools, config), texts, config)
    )


def _compute_sketch(text: str, config: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, config.shingle_words)
        signatures = shingles.signatures(config.slots)
        signature_bytes = config.slots * SLOT_TYPE.itemsize
        return pa.StructArray.from_arrays(
            [
                *shingles.digests(),
                (1 + np.diff(shingles.bounds) // _SHINGLES_PER_LOAD_UNIT).astype(
                    np.int32
                ),
                to_binary_array(
                    signatures.ravel(), np.arange(len(texts) + 1) * signature_bytes
                ),
            ],
            ["digest", "check", "load", "signature"],
        )

    return map_texts(
        sketch_batch, "digest bigint, check bigint, load int, signature binary", text
    )


def _find_candidate_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``id``, ``load`` and ``anchor`` for LSH buckets with multiple documents."""
    band_bytes = config.band_slots * SLOT_TYPE.itemsize
    band_hashes = [
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(config.bands)
    ]
    banded = sketches.selectExpr(
        "id", "load", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )
    anchors = (
        banded.groupBy("bucket")
        .agg(F.min("id").alias("anchor"), F.count("*").alias("size"))
        .where("size > 1")
    )
    anchors = materialize(anchors.drop("size"), "anchors")
    return prefilter_by_keys(banded, "bucket", anchors.select("bucket")).join(
        anchors, "bucket"
    )


def _build_anchor_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles with an anchor on the left and one block of its buckets' members on the right."""
    non_anchors = (
        members.where("id <> anchor").select("anchor", "id", "load").distinct()
    )
    block_count = F.ceil(F.sum("load") / config.block).alias("blocks")
    blocks = materialize(non_anchors.groupBy("anchor").agg(block_count), "blocks")
    left = blocks.selectExpr(
        "anchor", "explode(sequence(0, blocks - 1))", "anchor", "true"
    )
    right = non_anchors.join(blocks, "anchor").selectExpr(
        "anchor", "pmod(xxhash64(id), blocks)", "id", "false"
    )
    tiles = left.union(right).toDF("anchor", "right_block", "id", "on_left")
    return tiles.selectExpr("*", "0L AS left_block", "false AS is_last", "id AS label")


def _with_cluster_label(
    df: DataFrame, classes: DataFrame, key: str = "id", name: str = "label"
) -> DataFrame:
    """Add each key's cluster label, defaulting to the key itself for documents with no edges."""
    joined = df.drop(name).join(classes.toDF(key, name), key, "left")
    return joined.withColumn(name, F.coalesce(name, key))


def _find_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, each with its cluster ``label``."""
    labelled = _with_cluster_label(members, classes)
    bucket_status = labelled.groupBy("bucket").agg(
        F.expr("min(label) <> max(label) AS is_open")
    )
    return _join_skewed_groups(
        labelled, bucket_status.where("is_open").drop("is_open"), "bucket"
    )


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge clusters along edges between labels, recomputing only the affected components."""
    links = materialize(links, "links")
    if links.isEmpty():
        return classes
    label_mapping = connected_components(links).toDF("component", "merged")
    singletons = label_mapping.join(classes, "component", "left_anti").selectExpr(
        "component", "component"
    )
    relabelled = classes.union(singletons).join(label_mapping, "component", "left")
    return materialize(
        relabelled.selectExpr("node", "nvl(merged, component) component"), "classes"
    )


def _remaining_tiles(pools: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles covering every pair in a pool that is not yet in the same cluster.

    A pool is the union of an anchor's unresolved buckets, which mostly overlap. It is split into
    blocks, with those of its largest cluster last. Each other block is paired with all later blocks.
    """
    block_counts = (
        pools.groupBy("anchor", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("anchor")
        .agg(
            F.max(F.struct("load", "label")).alias("largest"),
            F.sum("load").alias("load"),
        )
        .selectExpr(
            "anchor",
            "largest.label AS largest",
            f"ceil((load - largest.load) / {config.block}) AS minor",
            f"ceil(largest.load / {config.block}) AS major",
        )
    )
    return (
        _join_skewed_groups(pools, block_counts, "anchor")
        .selectExpr(
            "*",
            "if(label = largest, minor + pmod(xxhash64(id), major), pmod(xxhash64(id), minor)) own",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, if(own < minor, minor + major, minor) - 1)) AS other",
        )
        .where("own <> other")
        .selectExpr(
            "anchor",
            "least(own, other) AS left_block",
            "greatest(own, other) AS right_block",
            "greatest(own, other) = minor + major - 1 AS is_last",
            "own < other AS on_left",
            "id",
            "label",
        )
    )


def _join_skewed_groups(
    df: DataFrame, aggregates: DataFrame, join_keys: str | list[str]
) -> DataFrame:
    """Join rows to per-group aggregates when group sizes may be heavily skewed.

    Spark splits a skewed partition only if the other side is not aggregated in the same stage.
    Materializing that side also gives it size statistics, so it is broadcast when small.
    """
    return df.join(materialize(aggregates, "groups"), join_keys)


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between the labels of similar documents that share a tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, config)

    grouped = tiles.join(texts, "id").groupBy("anchor", "left_block", "right_block")
    return grouped.applyInArrow(verify_tile, "a bigint, b bigint")


def _find_edges_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare the left block with the right block and, in the left block's last tile, with itself.

    Pairs that are already connected are skipped, so there are fewer edges than documents.
    """
    shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
    weighted_shingles = cache(shingles.weighted)
    on_left = tile["on_left"].to_numpy()
    labels = tile["label"].to_numpy()
    compare_within_left = tile["is_last"][0].as_py()
    signatures = shingles.signatures(config.slots) if on_left.sum() > 1 else None
    components, edges = labels.copy(), []
    for i in np.flatnonzero(on_left):
        candidates = np.flatnonzero(
            ~on_left | (compare_within_left & (np.arange(len(labels)) > i))
        )
        if signatures is not None:
            agreement = (signatures[candidates] == signatures[i]).sum(axis=1)
            order = np.argsort(-agreement, kind="stable")
            candidates = candidates[order][agreement[order] >= config.least_agreement]
        for j in candidates:
            if components[j] == components[i]:
                continue
            if (
                probability_jaccard(weighted_shingles(i), weighted_shingles(j))
                >= config.threshold - 1e-9
            ):
                edges.append((labels[i], labels[j]))
                components[components == components[j]] = components[i]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
