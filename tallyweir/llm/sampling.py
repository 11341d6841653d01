"""Bounded, deterministic sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.texts import sanitize_text


def sample_by_key(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the rows with the ``size`` smallest hashes of ``key``, regardless of partitioning.

    Only the key column is read to find the cutoff, so wide rows are not shuffled.
    """
    key_hash = F.xxhash64(key)
    smallest_hashes_df = df.select(key_hash.alias("rank")).orderBy("rank").limit(size)
    return df.where(
        key_hash
        <= F.lit(smallest_hashes_df.agg(F.max("rank")).first()[0]).cast("bigint")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, size: int, key: str, text: str
) -> DataFrame:
    """Sample at most ``size`` labelled documents as ``key``, ``text`` and a boolean ``label``.

    Null keys and labels are ignored. A document with conflicting labels is treated as negative.
    """
    resolved_labels_df = (
        labels.select(
            F.col(key).alias("key"), (F.col(label).cast("int") > 0).alias("label")
        )
        .dropna()
        .groupBy("key")
        .agg(F.bool_and("label").alias("label"))
    )
    doc_keys_df = docs.select(F.col(key).alias("key"))
    sampled_df = (
        resolved_labels_df.join(doc_keys_df, "key", "left_semi")
        .orderBy(F.xxhash64("key"))
        .limit(size)
    )
    texts_df = docs.select(F.col(key).alias("key"), sanitize_text(text).alias("text"))
    # Broadcast the sampled labels to avoid shuffling the texts; the limit bounds the broadcast size.
    return texts_df.join(F.broadcast(sampled_df), "key")
