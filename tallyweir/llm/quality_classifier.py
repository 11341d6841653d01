"""Score document quality from passage features, training on document-level labels only."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.attention import (
    AttentionModel,
    TrainingConfig,
    train_attention_model,
)
from tallyweir.llm.passages import WORD_BUCKETS, extract_passage_features
from tallyweir.llm.sampling import sample_labelled_texts
from tallyweir.llm.texts import to_binary_array, map_texts, segment_ids, to_utf8_buffer
from tallyweir.workspace import staged

# Lower bound on the feature scale, so standardization does not over-amplify low-variance features.
_MIN_SCALE = 0.05
# The many bag-of-words features are noisy, so they are down-weighted relative to the rate features.
_BAG_SCALE = 0.25


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 8000,
    max_passages: int = 100_000,
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> AttentionModel:
    """Train on at most ``max_examples`` whole documents and ``max_passages`` passages in total.

    Spark samples by key hash and extracts the passage features from the text alone. Documents
    larger than a tenth of the passage budget are excluded. The same labels produce the same model
    regardless of partitioning. With no labels, every score is 0.5.
    """
    num_features = extract_passage_features(pa.array([""]))[0].shape[1]
    row_bytes = num_features * np.float32().itemsize

    def featurize(texts: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(texts)
        return to_binary_array(features.ravel(), bounds * row_bytes)

    features_df = sample_labelled_texts(
        docs, labels, label, max_examples, key, text
    ).select(
        F.xxhash64("key").alias("rank"),
        "label",
        map_texts(featurize, "binary", "text").alias("bag"),
    )
    max_bytes = max_passages * row_bytes
    with staged(features_df, "bags") as bags_df:
        bags_df = bags_df.where(F.length("bag") <= max_bytes // 10)
        sizes = (
            bags_df.groupBy("rank").agg(F.sum(F.length("bag")).alias("bytes")).toArrow()
        )
        sizes = sizes.sort_by("rank")
        within_budget = np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
        max_rank = max(sizes["rank"].filter(within_budget).to_pylist(), default=None)
        sample = bags_df.where(
            F.col("rank") <= F.lit(max_rank).cast("bigint")
        ).toArrow()
    sample = sample.sort_by([("rank", "ascending"), ("bag", "ascending")])

    data, bounds = to_utf8_buffer(sample["bag"].combine_chunks())
    vectors = data.view(np.float32).reshape(-1, num_features)
    std = (
        vectors.std(axis=0, dtype=np.float64)
        if len(vectors)
        else np.zeros(num_features)
    )
    scale = np.maximum(std, _MIN_SCALE)
    scale[-WORD_BUCKETS:] = _BAG_SCALE
    targets = sample["label"].to_numpy().astype(float)
    return train_attention_model(vectors, bounds // row_bytes, targets, scale, config)


def score_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``key_passage``.

    All passages contribute to the score. ``key_passage`` is the zero-based index of the passage
    with the highest attention weight, or the first such passage in a tie. An empty or null text is
    treated as one empty passage.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(texts)
        scores, attention = model.score(features, bounds)
        attention_order = np.lexsort([-attention.round(9), segment_ids(bounds)])
        key_passages = (attention_order[bounds[:-1]] - bounds[:-1]).astype(np.int32)
        # Round off floating-point noise that depends on how rows are batched.
        return pa.StructArray.from_arrays(
            [scores.round(9), key_passages], ["score", "passage"]
        )

    prediction = map_texts(score_batch, "score double, passage int", text)
    return docs.withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= threshold).cast("int"),
            "key_passage": prediction["passage"],
        }
    )


def filter_by_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, with their columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_quality(wrapped_df, model, threshold)
        .where("predicted = 1")
        .select("row.*")
    )
