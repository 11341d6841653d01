"""Pack documents into fixed-length training sequences, splitting as few as possible."""

import json
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.best_fit import Placement, best_fit_decreasing
from tallyweir.llm.tokenization import TOKEN_ID_DTYPE, Vocabulary, token_ids
from tallyweir.workspace import materialize

MAX_SEQUENCE_LENGTH = 2048


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split only those longer than ``capacity`` tokens.

    Returns ``key``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). An empty or null text yields one piece
    containing the end token. Every row is treated as a document, so duplicate rows and null keys
    also produce pieces.
    """
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    return (
        docs.select(
            F.col(key).alias("key"), token_ids(text, vocabulary).alias("all_ids")
        )
        .selectExpr(
            "key",
            f"posexplode(transform(sequence(1, length(all_ids), {piece_bytes}), "
            f"at -> substring(all_ids, at, {piece_bytes}))) AS (piece, ids)",
        )
        .select(
            F.col("key").alias(key),
            "piece",
            (F.col("piece").cast("bigint") * capacity).alias("start"),
            F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    key: str = "doc_id",
    salts: int = 64,
    group_size: int = 1 << 20,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` using best-fit decreasing.

    Packing is global rather than per partition. Spark counts the pieces of each ``length``, the
    driver uses the counts to plan where the n-th piece of each length goes, and Spark ranks the
    pieces. To avoid skew on common lengths, each length is ranked in at least ``salts`` salted
    groups of at most roughly ``group_size`` rows. Ties are broken by key and piece, and each
    duplicate row is packed separately. A null length, or one outside 1 to ``capacity``, raises an
    error.

    One count per group is collected to the driver: at most ``capacity * salts``, plus one for every
    ``group_size`` pieces. The plan has one row per length.
    """
    spark = pieces.sparkSession
    input_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    materialized_df = materialize(pieces.select(input_cols), "pieces")
    rows_df = materialized_df.select(
        F.struct(*input_cols).alias("row"),
        F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
        F.xxhash64(key, "piece").alias("identity"),
    )

    length_counts = dict(rows_df.groupBy("length").count().collect())
    placements = defaultdict(list)
    for placement in best_fit_decreasing(length_counts, capacity):
        placements[placement.length].append(placement)

    salt_counts = {
        length: max(salts, -(-count // group_size))
        for length, count in length_counts.items()
    }
    salt_count_lookup = F.from_json(
        F.lit(json.dumps([salt_counts.get(length) for length in range(capacity + 1)])),
        "array<bigint>",
    )
    salted_df = rows_df.withColumn(
        "salt", F.pmod("identity", salt_count_lookup[F.col("length")])
    )
    group_sizes = {length: [0] * num_salts for length, num_salts in salt_counts.items()}
    for length, salt, count in salted_df.groupBy("length", "salt").count().collect():
        group_sizes[length][salt] = count
    plan_df = spark.createDataFrame(
        [
            (n, [0, *accumulate(sizes)], placements[n])
            for n, sizes in group_sizes.items()
        ],
        "length bigint, group_starts array<bigint>, "
        f"placements array<struct<{', '.join(f'{name}: bigint' for name in Placement._fields)}>>",
    )

    rank_in_range = "rank >= it.first_rank AND rank < it.first_rank + it.items"
    group_window = Window.partitionBy("length", "salt").orderBy(
        F.col("row")[key], "row.piece", "row"
    )
    return (
        salted_df.withColumn("place", F.row_number().over(group_window) - 1)
        .join(F.broadcast(plan_df), "length")
        .selectExpr("row", "placements", "group_starts[salt] + place AS rank")
        .selectExpr("row", "rank", f"inline(filter(placements, it -> {rank_in_range}))")
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id``, ``ids`` and the pieces' start ``offsets``.

    Each group is a single sequence, so its token count is bounded by the capacity.
    """
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )
