"""Test tokenization, sequence packing and the token store against reference implementations."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweir.llm import queries, recipes
from tallyweir.llm.best_fit import best_fit_decreasing
from tallyweir.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tallyweir.llm.perfect_hash import PerfectHash
from tallyweir.llm.raw_files import RawFolder, FileBackedArray
from tallyweir.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import EDGE_CASE_ROWS, collect_as_dict, generate_text

VOCABULARIES = [recipes.training_vocabulary, recipes.storage_vocabulary]
TEXT_FRAGMENTS = [
    *"ab ZÉßÿ×1.,'\n\t\r!é漢😀  ́\u0085\x1c\x00Σ",
    "  ",
    "'s",
    "<|endoftext|>",
    " the",
]


@cache
def library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(vocabulary, text: str | None) -> list[int]:
    encoding = library(vocabulary.path).encode(text or "", add_special_tokens=False)
    return [*encoding.ids, vocabulary.end_id]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoding_matches_reference_tokenizer(vocabulary, texts):
    ids, bounds = vocabulary().encode(pa.array(["unused", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, bounds[1:-1])]
    assert actual == [reference_token_ids(vocabulary(), text) for text in texts]


@given(st.lists(st.integers(1, 32), max_size=120))
def test_batched_best_fit_matches_per_item_best_fit(lengths):
    placements = [
        (
            p.first_bin + item // p.per_bin,
            p.first_offset + item % p.per_bin * p.length,
            p.length,
        )
        for p in best_fit_decreasing(Counter(lengths), 32)
        for item in range(p.items)
    ]
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, 32)


def test_packing_plan_stays_small_for_trillions_of_items():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(list(best_fit_decreasing(counts, 2048))) < 4 * 2048


def test_packing_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = reference_token_ids(recipes.training_vocabulary(), text)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(piece_ids), checksum(piece_ids)))
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_sequence_lengths(placements) == reference_best_fit(
        [piece[3] for piece in expected], 2048
    )


def test_salting_a_skewed_length_does_not_change_packing(table):
    rng = random.Random(0)
    lengths = [12] * 400 + [rng.randint(1, 32) for _ in range(200)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = table("doc_id bigint, piece int, length bigint", rows)
    packed_rows = pack_pieces(pieces_df, 32, salts=1, group_size=20).collect()
    assert sorted(row[:3] for row in packed_rows) == rows
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, 32)


def test_packing_edge_case_rows_preserves_all_token_ids(odd_docs, no_docs):
    vocabulary = recipes.training_vocabulary()
    packed_df = pack_pieces(split_into_pieces(odd_docs, vocabulary, 512), 512)
    actual = Counter()
    for _, data, offsets in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(data, "<u4")
        assert len(ids) <= 512
        actual.update(tuple(part.tolist()) for part in np.split(ids, offsets[1:]))
    tokenized_docs = [reference_token_ids(vocabulary, row[1]) for row in EDGE_CASE_ROWS]
    assert actual == Counter(
        tuple(doc[i : i + 512])
        for doc in tokenized_docs
        for i in range(0, len(doc), 512)
    )
    assert pack_pieces(split_into_pieces(no_docs, vocabulary)).collect() == []


def test_packing_raises_when_piece_exceeds_capacity(table):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            table("doc_id bigint, piece int, length bigint", [(1, 0, 9)]), capacity=8
        )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(2**40)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 4 * size + 256


def test_store_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected, start = {}, 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = reference_token_ids(recipes.storage_vocabulary(), text)
        expected[doc_id], start = (start, len(ids), checksum(ids)), start + len(ids)
    stored_df = queries.stored_tokens(spark, sample_dir)
    assert collect_as_dict(stored_df, *stored_df.columns) == expected


def test_shards_store_raw_ids_in_key_order_and_index_matches_only_stored_keys(
    spark, table, tmp_path
):
    texts = {
        key * 7919 % 1009 - 500: generate_text(key % 9, seed=key) for key in range(600)
    }
    vocabulary = recipes.storage_vocabulary()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    write_token_store(docs_df, str(tmp_path / "store"), vocabulary, keys_per_part=50)
    # Simulate an orphaned shard file left by a lost executor.
    (tmp_path / "store" / "ids-000000-99999.bin").write_bytes(b"junk")

    store = TokenStore.open(
        spark, str(Path(tmp_path / "store").rename(tmp_path / "moved here"))
    )
    assert len(store.shard_files) > 1 and len(store.index_files) == 12
    shard_bytes = b"".join(
        (tmp_path / "moved here" / name).read_bytes() for name in store.shard_files
    )
    expected_ids = [
        reference_token_ids(vocabulary, texts[key]) for key in sorted(texts)
    ]
    assert np.frombuffer(shard_bytes, "<u2").tolist() == sum(expected_ids, [])
    for key in range(-520, 520, 13):
        ids = store.get(key)
        assert (
            ids.tolist() == reference_token_ids(vocabulary, texts[key])
            if key in texts
            else ids is None
        )
    keys_df = table("doc_id bigint", [(key,) for key in [*range(-600, 600), 0, None]])
    assert sorted(row.doc_id for row in store.fetch(keys_df).collect()) == sorted(texts)


def test_shard_size_is_bounded_and_point_lookup_reads_few_bytes(
    docs_of, tmp_path, monkeypatch
):
    texts = [generate_text(20, seed) for seed in range(3000)]
    vocabulary = recipes.storage_vocabulary()
    store = write_token_store(
        docs_of(texts), str(tmp_path / "a"), vocabulary, ids_per_shard=2000
    )
    max_doc_length = max(len(reference_token_ids(vocabulary, text)) for text in texts)
    assert (
        len(store.shard_files) > 50
        and max(np.diff(store.shard_starts)) < 2000 + max_doc_length
    )

    def spy_read(array, first, count):
        read_sizes.append(count * array.dtype.itemsize)
        return original_read(array, first, count)

    read_sizes = []
    original_read = FileBackedArray._read
    monkeypatch.setattr(FileBackedArray, "_read", spy_read)
    assert (
        store.get(1234).tolist() == reference_token_ids(vocabulary, texts[1234])
        and 0 < sum(read_sizes) < 1024
    )


def test_store_resolves_paths_through_session_mount_table(spark, tmp_path):
    session = spark.newSession()
    vocabulary = recipes.storage_vocabulary()
    session.conf.set("fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri())
    docs_df = session.createDataFrame([(7, "some text")], "doc_id bigint, text string")
    write_token_store(docs_df, "viewfs://tokens/data/store", vocabulary)
    store = TokenStore.open(session, "viewfs://tokens/data/store")
    assert store.get(7).tolist() == reference_token_ids(vocabulary, "some text")
    assert store.folder == RawFolder(f"file:{tmp_path}/store")


def test_store_deduplicates_edge_case_rows_by_key(odd_docs, no_docs, docs_of, tmp_path):
    vocabulary = recipes.storage_vocabulary()
    docs_df = odd_docs.unionByName(docs_of(["", "zzz"]), allowMissingColumns=True)
    store = write_token_store(docs_df, str(tmp_path / "odd"), vocabulary)
    actual = collect_as_dict(store.fetch(docs_df), "doc_id", "ids")
    texts = {0: ""} | {row[0]: row[1] for row in EDGE_CASE_ROWS if row[0] is not None}
    assert {key: np.frombuffer(ids, "<u4").tolist() for key, ids in actual.items()} == {
        key: reference_token_ids(vocabulary, text) for key, text in texts.items()
    }
    empty_store = write_token_store(no_docs, str(tmp_path / "empty"), vocabulary)
    assert empty_store.get(1) is None and empty_store.fetch(docs_df).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path / "odd"), vocabulary)
