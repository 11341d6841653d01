import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tallyweir.llm import near_duplicates, prefilter, queries
from tallyweir.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyweir.llm.probminhash import Shingles, probability_jaccard
from tallyweir.llm.rare_shingles import build_prefix_buckets
from tests.llm.corpus import LONG_TEXT, collect_as_dict, generate_text


def weights(text: str) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    """Return the probability Jaccard similarity, computing each term once per distinct weight pair."""
    pair_counts = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in pair_counts.items())
        for (xi, yi), count in pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    doc_weights = {doc_id: weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(texts):
        for shingle in doc_weights[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }:
        if (
            clusters[a] != clusters[b]
            and reference_similarity(doc_weights[a], doc_weights[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"changed{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("repeats", "edits"), [(1, 0), (1, 3), (4, 2), (30, 10)])
def test_signatures_approximate_exact_similarity(repeats, edits):
    base = generate_text(100, seed=0)
    repeated_text = generate_text(30, seed=1)
    texts = [
        f"{base} {repeated_text * repeats}",
        f"{apply_random_edits(base, edits, 0)} {repeated_text}",
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    exact = probability_jaccard(shingles.weighted(0), shingles.weighted(1))
    assert exact == pytest.approx(reference_similarity(*map(weights, texts)))
    left, right = shingles.signatures(8192)
    assert (left == right).mean() == pytest.approx(exact, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", generate_text(7, seed=1), generate_text(5000, seed=2)]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(192)
    for text, signature in zip(texts, batch_signatures):
        assert (Shingles.of(pa.array([text]), 5).signatures(192)[0] == signature).all()


def test_groups_chains_and_near_misses_match_brute_force_with_small_tiles(docs_of):
    base = generate_text(150, seed=3)
    chain = [generate_text(120, seed=4)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [apply_random_edits(base, 1 + i % 5, i) for i in range(150)]
    texts += (
        chain
        + [base.upper()] * 30
        + [f"{generate_text(40, 5)} {generate_text(8, n)}" for n in range(40)]
    )
    random.Random(0).shuffle(texts)
    clusters = cluster_near_duplicates(docs_of(texts), SimilarityConfig(block=8))
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 10 < len(set(expected.values())) < 150
    assert collect_as_dict(clusters, "doc_id", "class_id") == expected


def test_finds_similar_pair_when_neither_matches_bucket_anchor(docs_of):
    base = generate_text(200, seed=6)
    variant = apply_random_edits(base, 8, seed=1)
    # With one hash per LSH band, the three documents share most of their buckets.
    clusters = cluster_near_duplicates(
        docs_of([base, variant, f"{variant} more"]), SimilarityConfig(0.8, 5, 2, 1)
    )
    assert collect_as_dict(clusters, "doc_id", "class_id") == {0: 0, 1: 1, 2: 1}


def test_every_similar_pair_shares_a_prefix_bucket(docs_of):
    rng = random.Random(1)
    base = generate_text(90, seed=7).split()
    repeated_text = f" {generate_text(6, seed=8)}"
    texts = [
        apply_random_edits(
            " ".join(base[: rng.randint(65, 90)]), rng.randrange(3), i % 9
        )
        + repeated_text * rng.choice([0, 1, 2, 30])
        + f" {generate_text(rng.randrange(12), seed=100 + i)}"
        for i in range(150)
    ]
    buckets = defaultdict(set)
    doc_weights = list(map(weights, texts))
    docs = docs_of(texts).selectExpr("doc_id AS id", "text", "1 AS load")
    for row in build_prefix_buckets(docs, 5, 0.8).collect():
        buckets[row.id].add(row.bucket)
    all_pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in all_pairs
        if reference_similarity(doc_weights[a], doc_weights[b]) >= 0.8
    ]
    assert len(similar_pairs) > 50 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


@pytest.mark.parametrize("own_words", [range(40, 41), range(10, 45)])
def test_templated_documents_avoid_all_pairs_comparison(
    docs_of, monkeypatch, own_words
):
    monkeypatch.delattr(near_duplicates, "_remaining_tiles")
    sizes = random.Random(2).choices(own_words, k=120)
    texts = [
        f"{generate_text(160, seed=9)} {generate_text(size, 100 + n)}"
        for n, size in enumerate(sizes)
    ]
    actual = collect_as_dict(
        cluster_near_duplicates(docs_of(texts)), "doc_id", "class_id"
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_clusters(sample_texts)
    actual = collect_as_dict(
        queries.near_duplicates(spark, sample_dir), "doc_id", "class_id", "is_kept"
    )
    assert actual == {
        doc_id: (label, doc_id == label) for doc_id, label in expected.items()
    }


def test_bitmap_prefilter_does_not_change_join_results(table, monkeypatch):
    # Shrink the bitmap so that most keys collide.
    monkeypatch.setattr(prefilter, "_WORDS", 2)
    ids = [*range(-200, 200), 3, None]
    df = table("id int, bitmap_word string", [(key, "mine") for key in ids])
    keys_df = table("id bigint", [(key,) for key in range(0, 900, 3)] * 2)
    for join, keeps_matches in (
        (prefilter.semi_join, True),
        (prefilter.anti_join, False),
    ):
        expected = [
            (key, "mine") for key in ids if (key in range(0, 900, 3)) == keeps_matches
        ]
        assert Counter(map(tuple, join(df, "id", keys_df).collect())) == Counter(
            expected
        )


def test_edge_case_rows(odd_docs, no_docs, docs_of):
    docs = odd_docs.unionByName(
        docs_of([f"{LONG_TEXT} and more"]), allowMissingColumns=True
    )
    clusters = collect_as_dict(cluster_near_duplicates(docs), "doc_id", "class_id")
    assert clusters == {0: 0, 2**62: 0, 1: 1, 2: 2, 3: 2, 4: 2, -5: -5}
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == {
        0: 1,
        1: 2,
        2: 1,
        -5: 1,
        None: 1,
    }
    assert cluster_near_duplicates(no_docs).collect() == []
