"""Tests for the learned quality rules and passage classifier. Low-quality text is synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweir.llm import attention, queries, recipes
from tallyweir.llm.decision_list import DecisionList, learn_decision_list
from tallyweir.llm.passages import PASSAGE_WORDS, extract_passage_features
from tallyweir.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_classifier,
)
from tallyweir.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tallyweir.llm.tables import LABELS
from tallyweir.llm.words import Words
from tests.llm.corpus import EDGE_CASE_ROWS, collect_as_dict, generate_text

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def count_repeated_words(words: list[str]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})


def brute_force_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    symbols, repeats = len(re.findall("[#*$%&|<>]", text)), count_repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


@pytest.fixture(scope="module")
def held_out(spark, sample_dir) -> dict[int, int]:
    return collect_as_dict(
        LABELS.load(spark, sample_dir).where(recipes.is_held_out()), "doc_id", "quality"
    )


@given(st.lists(st.text("ab \n\x0b\x1c é", max_size=30), min_size=1, max_size=5))
def test_word_splitting_and_repeat_counts_match_brute_force(texts):
    words = Words.of(pa.array(texts))
    actual = np.split(
        np.array(words.vocabulary.to_pylist())[words.codes], words.bounds[1:-1]
    )
    assert [part.tolist() for part in actual] == [split_words(text) for text in texts]
    repeat_masks = np.split(words.in_repeated_triples(), words.bounds[1:-1])
    assert [mask.sum() for mask in repeat_masks] == [
        count_repeated_words(split_words(text)) for text in texts
    ]


def test_rules_query_computes_exact_metrics_and_predicts_held_out_labels(
    spark, sample_dir, sample_texts, held_out
):
    verdicts_df = queries.rule_verdicts(spark, sample_dir)
    expected = {
        doc_id: brute_force_metrics(text) for doc_id, text in sample_texts.items()
    }
    assert collect_as_dict(verdicts_df, "doc_id", *BASE_COLUMNS) == expected
    assert verdicts_df.where("base_failed AND kept").count() == 0
    predictions = collect_as_dict(
        verdicts_df.where("NOT base_failed"), "doc_id", "kept"
    )
    assert (
        np.mean(
            [
                predictions[key] == label
                for key, label in held_out.items()
                if key in predictions
            ]
        )
        >= 0.97
    )


def test_decision_list_learns_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] < 0.3) & (features["c"] > 0.6)
    )
    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(4000) < 0.02)
    )
    assert 2 <= len(decision_list.rules) <= 6

    test_df = spark.range(4000).select(
        [F.rand(seed).alias(name) for seed, name in enumerate(features)]
    )
    has_match = decision_list.first_match(
        {name: F.col(name) for name in features}
    ).isNotNull()
    is_correct = has_match == F.expr("a > 0.8 OR (b < 0.3 AND c > 0.6)")
    assert test_df.select(F.avg(is_correct.cast("int"))).first()[0] >= 0.98


def test_scores_query_predicts_held_out_labels(
    spark, sample_dir, sample_texts, held_out
):
    scores = collect_as_dict(
        queries.quality_scores(spark, sample_dir), "doc_id", "held_out", "predicted"
    )
    assert scores.keys() == sample_texts.keys()
    assert (
        np.mean([scores[key] == (True, label) for key, label in held_out.items()])
        >= 0.97
    )


def test_scores_match_brute_force_attention_pooling(spark, sample_dir, sample_docs):
    model = train_quality_classifier(
        sample_docs, recipes.load_training_labels(spark, sample_dir)
    )
    weights = model.weights

    def brute_force_score(text: str) -> float:
        weighted_sum, total_weight = 0, 0
        for passage in extract_passage_features(pa.array([text]))[0]:
            inputs = np.clip((passage - model.centre) / model.scale, -3, 3)
            encoded = np.maximum(
                0, inputs @ weights["encoder"] + weights["encoder_bias"]
            )
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            weight = math.exp(gated @ weights["attention"])
            weighted_sum = weighted_sum + weight * (encoded @ weights["output"])
            total_weight = total_weight + weight
        return 1 / (
            1 + math.exp(-weighted_sum / total_weight - weights["output_bias"][0])
        )

    rows = score_quality(sample_docs, model).collect()
    expected = [brute_force_score(row.text) for row in rows]
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-8)


def test_attention_finds_single_low_quality_passage_in_long_text(docs_of, table):
    def make_text(doc_id: int) -> str:
        passages = [
            generate_text(PASSAGE_WORDS, seed=100 * doc_id + i) for i in range(12)
        ]
        if doc_id % 2:
            passages[doc_id % 12] = " ".join(
                f"{word}$$" for word in passages[0].split()
            )
        return " ".join(passages)

    docs_df = docs_of([make_text(doc_id) for doc_id in range(160)])
    labels_df = table(LABELS, [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(120)])
    model = train_quality_classifier(docs_df, labels_df)
    predictions = collect_as_dict(
        score_quality(docs_df, model), "doc_id", "predicted", "key_passage"
    )
    assert all(predictions[doc_id][0] == 1 for doc_id in range(120, 160, 2))
    assert all(predictions[doc_id] == (0, doc_id % 12) for doc_id in range(121, 160, 2))
    retrained = train_quality_classifier(
        docs_df.repartition(7), labels_df.repartition(3)
    )
    assert all(
        np.array_equal(model.weights[name], retrained.weights[name])
        for name in model.weights
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5, attention.TrainingConfig(4, 3), rng)
    weights["output"] += rng.normal(size=4)
    inputs = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides) -> float:
        scores, _ = attention.AttentionModel(0, 1, weights | overrides).score(
            inputs, bounds
        )
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in attention.compute_gradients(
        weights, inputs, bounds, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4)


def test_handles_edge_case_rows_and_labels(odd_docs, no_docs, table):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, None, 0),
        (None, 1, 0),
        (4, 1, 0),
        (4, 0, 0),
    ]
    labels_df = table(LABELS, label_rows)
    verdicts_df = apply_quality_rules(
        odd_docs, learn_quality_rules(odd_docs, labels_df)
    )
    expected = Counter(brute_force_metrics(row[1] or "") for row in EDGE_CASE_ROWS)
    assert Counter(map(tuple, verdicts_df.select(*BASE_COLUMNS).collect())) == expected

    model = train_quality_classifier(odd_docs, labels_df)
    scored_df = score_quality(odd_docs, model)
    assert scored_df.where("score BETWEEN 0 AND 1 AND kept = 'mine'").count() == len(
        EDGE_CASE_ROWS
    )
    filtered_df = filter_by_quality(odd_docs, model)
    assert (
        filtered_df.columns == odd_docs.columns
        and filtered_df.exceptAll(odd_docs).count() == 0
    )

    assert learn_quality_rules(no_docs, labels_df) == DecisionList()
    assert apply_quality_rules(no_docs, DecisionList()).collect() == []
    untrained = train_quality_classifier(no_docs, labels_df)
    assert score_quality(odd_docs, untrained).select("score").distinct().collect() == [
        (0.5,)
    ]
    assert score_quality(no_docs, untrained).collect() == []
