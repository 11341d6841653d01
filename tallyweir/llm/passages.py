"""Split texts into passages and compute a feature vector for each passage."""

import numpy as np
import pyarrow as pa

from tallyweir.llm.texts import sizes_to_bounds, segment_ids, segment_sums
from tallyweir.llm.words import Words, first_occurrence_mask

PASSAGE_WORDS = 48
WORD_BUCKETS = 64


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and bounds; text ``i`` has rows ``bounds[i]:bounds[i+1]``.

    Each text is split evenly into passages of at most :data:`PASSAGE_WORDS` words, so every word
    belongs to exactly one passage. An empty text yields one empty passage. The features are the
    passage length, the rates of character classes, word classes and repetition, and finally a
    hashed bag of words.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    text_bounds = sizes_to_bounds(passage_counts)
    text_idx = segment_ids(text_bounds)
    passage_idx = np.arange(len(text_idx)) - text_bounds[text_idx]
    starts = (
        words.bounds[text_idx]
        + passage_idx * word_counts[text_idx] // passage_counts[text_idx]
    )
    bounds = np.append(starts, words.bounds[-1])

    word_features = [feature[words.codes] for feature in words.traits().values()] + [
        ~first_occurrence_mask(words.numbered_within(bounds)),
        words.stutters(),
        words.in_repeated_triples(),
    ]
    buckets = segment_ids(bounds) * WORD_BUCKETS + (
        words.hashes() % WORD_BUCKETS
    ).astype(int)
    bag_of_words = np.bincount(buckets, minlength=len(text_idx) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    sizes = np.diff(bounds)[:, None]
    counts = np.column_stack(
        [*(segment_sums(values, bounds) for values in word_features), bag_of_words]
    )
    features = np.column_stack(
        [sizes / PASSAGE_WORDS, np.log1p(counts / np.maximum(sizes, 1))]
    )
    return features.astype(np.float32), text_bounds
