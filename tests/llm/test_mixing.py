import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyweir.llm import queries, recipes
from tallyweir.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_token_quotas,
    sample_mixture,
)
from tallyweir.llm.tokenization import token_count
from tests.llm.corpus import EDGE_CASE_ROWS

LEVELS = (
    MixtureLevel("domain", {"web": 3}),
    MixtureLevel("lang", {"en": 2, ("books", "en"): 1, "xx": 0}),
)
SCHEMA = "doc_id bigint, domain string, lang string, tokens bigint"


@pytest.fixture
def quotas(table):
    def compute_quotas(
        available: dict[tuple, int], mixture: MixtureConfig
    ) -> dict[tuple, int]:
        leaves = table("path array<string>, available bigint", list(available.items()))
        return {
            tuple(row.path): row.quota
            for row in allocate_token_quotas(leaves, mixture).collect()
        }

    return compute_quotas


def reference_allocation(
    available: dict, mixture: MixtureConfig, budget: float, node=()
) -> dict:
    """Allocate the budget by weight, capping each child at its capacity and redistributing the excess."""
    if len(node) == len(mixture.levels):
        return {node: budget}
    level = mixture.levels[len(node)]
    capacity = Counter()
    for path, tokens in available.items():
        if path[: len(node)] == node:
            capacity[path[: len(node) + 1]] += tokens * mixture.max_epochs
    weights = {
        child: level.weights.get(child[-1], level.otherwise) for child in capacity
    }
    allocated = dict.fromkeys(capacity, 0.0)
    while (
        unsaturated := [c for c in capacity if allocated[c] < capacity[c]]
    ) and budget > 1e-6:
        tokens_per_weight = budget / sum(weights[child] for child in unsaturated)
        for child in unsaturated:
            increment = min(
                tokens_per_weight * weights[child], capacity[child] - allocated[child]
            )
            allocated[child], budget = allocated[child] + increment, budget - increment
    child_quotas = [
        reference_allocation(available, mixture, allocated[child], child)
        for child in capacity
    ]
    return {path: quota for subtree in child_quotas for path, quota in subtree.items()}


def test_shortfall_is_redistributed_to_siblings_first(quotas):
    available = {
        ("web", "en"): 100,
        ("web", "de"): 900,
        ("books", "en"): 900,
        ("books", "xx"): 900,
    }
    expected = {
        ("web", "en"): 100,
        ("web", "de"): 500,
        ("books", "en"): 200,
        ("books", "xx"): 0,
    }
    assert quotas(available, MixtureConfig(LEVELS, tokens=800)) == expected
    expected |= {("web", "de"): 900, ("books", "en"): 600}
    assert quotas(available, MixtureConfig(LEVELS, tokens=1600)) == expected
    assert quotas(available, MixtureConfig(LEVELS, tokens=10**6)) == expected | {
        ("books", "en"): 900
    }


@pytest.mark.parametrize("seed", range(3))
def test_quotas_match_reference_allocation_and_sum_to_budget(quotas, seed):
    rng = random.Random(seed)
    levels = [
        MixtureLevel(name, {value: rng.uniform(0.1, 9) for value in "abc"})
        for name in "xyz"
    ]
    paths = {tuple(rng.choices([*"abcd", None], k=3)) for _ in range(60)}
    available = {path: int(10 ** rng.uniform(0, 6)) for path in paths}
    mixture = MixtureConfig(levels, tokens=sum(available.values()), max_epochs=2)
    actual = quotas(available, mixture)
    assert actual == pytest.approx(
        reference_allocation(available, mixture, mixture.tokens), abs=3
    )
    assert sum(actual.values()) == mixture.tokens


def test_samples_full_epochs_then_seeded_prefix_per_leaf(table):
    rows = [
        (doc_id, "web", "en" if doc_id < 100 else "de", 10) for doc_id in range(1100)
    ]
    docs = table(SCHEMA, rows)
    mixture = MixtureConfig(LEVELS, tokens=3750, max_epochs=4)

    def collect_sample(df, config) -> set[tuple]:
        mixed = sample_mixture(df, config, "tokens")
        return set(map(tuple, mixed.select("doc_id", "lang", "epoch").collect()))

    sampled = collect_sample(docs, mixture)
    per_epoch = Counter((lang, epoch) for _, lang, epoch in sampled)
    assert per_epoch == {("en", 0): 100, ("en", 1): 100, ("en", 2): 50, ("de", 0): 125}
    assert collect_sample(docs.repartition(5), mixture) == sampled
    assert collect_sample(docs, replace(mixture, seed=1)) != sampled
    assert collect_sample(docs, replace(mixture, tokens=3900)) > sampled


def test_query_matches_sequential_sampling_per_leaf(spark, sample_dir, sample_docs):
    mixture = recipes.MULTI_EPOCH_MIXTURE
    leaves = defaultdict(list)
    epoch_hashes = [
        F.xxhash64(F.lit(mixture.seed), F.lit(n), F.xxhash64("doc_id"))
        for n in range(4)
    ]
    tokens = token_count("text", recipes.training_vocabulary())
    columns = (
        "doc_id",
        tokens,
        F.array(epoch_hashes),
        recipes.source_to_domain("source"),
        "lang",
        "source",
    )
    for doc_id, n_tokens, sort_keys, *leaf in sample_docs.select(*columns).collect():
        leaves[tuple(leaf)].append((doc_id, n_tokens, sort_keys))
    available = {
        leaf: sum(n_tokens for _, n_tokens, _ in docs) for leaf, docs in leaves.items()
    }

    expected, borderline = set(), set()
    for leaf, remaining in reference_allocation(
        available, mixture, sum(available.values())
    ).items():
        for epoch in range(mixture.max_epochs):
            for doc_id, n_tokens, _ in sorted(
                leaves[leaf], key=lambda doc: doc[2][epoch] % 2**64
            ):
                # Quotas are rounded at each of the three levels, so allow a 3-token tolerance.
                borderline |= (
                    {(doc_id, epoch)} if abs(n_tokens / 2 - remaining) <= 3 else set()
                )
                expected |= {(doc_id, epoch)} if n_tokens / 2 < remaining else set()
                remaining -= n_tokens
    actual = (
        queries.source_mixture(spark, sample_dir).select("doc_id", "epoch").collect()
    )
    assert set(map(tuple, actual)) ^ expected <= borderline and len(borderline) < 5


def test_query_matches_domain_weights(spark, sample_dir):
    rows = queries.source_mixture(spark, sample_dir).collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert max(row.epoch for row in rows) < recipes.MULTI_EPOCH_MIXTURE.max_epochs
    percent_by_domain = defaultdict(int)
    for row in rows:
        percent_by_domain[row.domain] += (
            100 * row.n_tokens / sum(row.n_tokens for row in rows)
        )
    assert percent_by_domain == pytest.approx(recipes.MIXTURE_LEVELS[0].weights, abs=2)


def test_edge_case_rows(odd_docs, no_docs):
    two_epoch_config = MixtureConfig(
        [MixtureLevel("lang"), MixtureLevel("source")], share=2.0, max_epochs=2
    )
    mixed = sample_mixture(
        odd_docs, two_epoch_config, F.coalesce(F.length("text"), F.lit(0)) + 1
    )
    assert Counter(row.epoch for row in mixed.collect()) == {
        0: len(EDGE_CASE_ROWS),
        1: len(EDGE_CASE_ROWS),
    }
    assert mixed.drop("epoch").distinct().exceptAll(odd_docs.drop("epoch")).count() == 0
    assert sample_mixture(odd_docs, two_epoch_config, F.lit(None)).count() == 0
    assert sample_mixture(no_docs, two_epoch_config, "n_chars").count() == 0
    with pytest.raises(ValueError):
        MixtureConfig([MixtureLevel("lang", {"en": -1})])
