"""Filter documents with two fixed rules and a decision list learned from labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.decision_list import DecisionList, learn_decision_list
from tallyweir.llm.sampling import sample_labelled_texts
from tallyweir.llm.text_statistics import COUNT_FIELDS, text_counts, text_ratios


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
) -> DecisionList:
    """Learn rules that match documents with label 0, using at most ``max_examples`` examples.

    Spark computes the sample's text statistics, and only those are collected for fitting. If there
    are no labels or only one class, the result is an empty list that rejects nothing.
    """
    sample_df = sample_labelled_texts(docs, labels, label, max_examples, key, text)
    ratios = text_ratios(F.col("counts"))
    examples = (
        sample_df.select("key", "label", text_counts("text").alias("counts"))
        .select(
            F.xxhash64("key").alias("order"),
            "label",
            *(v.alias(k) for k, v in ratios.items()),
        )
        .orderBy("order", *ratios)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in ratios}
    return learn_decision_list(features, ~examples["label"].to_numpy().astype(bool))


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add the text count columns, ``base_failed``, ``failed_rule`` and ``kept``.

    A text fails the fixed rules if it has fewer than ``min_words`` words (which includes empty and
    null texts) or more than ``max_repeat_percent`` percent of its words are in repeated trigrams.
    ``failed_rule`` describes the first matching learned rule. A text is kept if it fails no rule.
    """
    counts = text_counts(text)
    base_failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    failed_rule = rules.first_match(text_ratios(counts))
    # Use a single projection so that Spark evaluates the counts only once.
    return docs.withColumns(
        {name: counts[name] for name in COUNT_FIELDS}
        | {
            "base_failed": base_failed,
            "failed_rule": failed_rule,
            "kept": ~base_failed & failed_rule.isNull(),
        }
    )
