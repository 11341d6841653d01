"""Semi and anti joins that use a bitmap prefilter to avoid shuffling most wide rows.

The join keys are hashed into a fixed-size bitmap, which is broadcast. A row whose bit is not set
cannot match, so only the remaining rows are shuffled for the exact join. The result is always
exact; with very many keys the bitmap saturates and only becomes less selective.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, stored one per row.
_WORDS = 1 << 18


def semi_join(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return rows whose integer ``key`` is in ``keys_df``, a materialized single-column table."""
    candidates_df = prefilter_by_keys(df, key, keys_df)
    return candidates_df.join(keys_df, candidates_df[key] == keys_df[0], "left_semi")


def anti_join(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in ``keys_df``, including rows with a null key."""
    candidates_df = prefilter_by_keys(df, key, keys_df)
    false_positives_df = candidates_df.join(
        keys_df, candidates_df[key] == keys_df[0], "left_anti"
    )
    return _join_on_bitmap(df, key, keys_df, "left_anti").union(false_positives_df)


def prefilter_by_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus some false positives."""
    return _join_on_bitmap(df, key, keys_df, "left_semi")


def _join_on_bitmap(df: DataFrame, key: str, keys_df: DataFrame, how: str) -> DataFrame:
    word_idx, mask = _place(keys_df[0])
    bitmap_df = keys_df.groupBy(word_idx.alias("bitmap_word")).agg(
        F.bit_or(mask).alias("bitmap_bits")
    )
    word_idx, mask = _place(df[key])
    is_set = (word_idx == bitmap_df["bitmap_word"]) & (
        mask.bitwiseAND(bitmap_df["bitmap_bits"]) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_set, how)


def _place(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key.cast("bigint"))
    mask = F.call_function(
        "shiftleft", F.expr("1L"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_WORDS)), mask
