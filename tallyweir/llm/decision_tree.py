"""A small binary decision tree, trained by information gain and applied as a Spark expression."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An internal node: rows with ``feature <= threshold`` go to ``low``, the rest to ``high``."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool

# Minimum information gain required to split a node, in bits summed over its rows.
_MIN_GAIN = 16.0


def fit_decision_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int = 16,
    min_samples_leaf: int = 8,
) -> Tree:
    """Fit a tree by greedy splitting on information gain. Tied or empty leaves predict True."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority_label
    splits = [
        (*_find_best_split(values, labels, min_samples_leaf), name)
        for name, values in features.items()
    ]
    gain, threshold, feature = max(splits, key=lambda split: split[0])
    if gain < _MIN_GAIN:
        return majority_label
    is_low = features[feature] <= threshold
    low, high = (
        fit_decision_tree(
            {k: v[mask] for k, v in features.items()},
            labels[mask],
            max_depth - 1,
            min_samples_leaf,
        )
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def tree_to_column(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Convert the tree to nested CASE expressions."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, tree_to_column(tree.low, features)).otherwise(
        tree_to_column(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the highest information gain in bits and the threshold that achieves it."""
    order = np.argsort(values)
    values, cum_positives, n_rows = values[order], np.cumsum(labels[order]), len(values)
    low_sizes = np.flatnonzero(np.diff(values) > 0) + 1
    low_sizes = low_sizes[
        (low_sizes >= min_samples_leaf) & (low_sizes <= n_rows - min_samples_leaf)
    ]
    if not len(low_sizes):
        return 0.0, 0.0
    low_positives = cum_positives[low_sizes - 1]
    gains = (
        _total_entropy(cum_positives[-1], n_rows)
        - _total_entropy(low_positives, low_sizes)
        - _total_entropy(cum_positives[-1] - low_positives, n_rows - low_sizes)
    )
    best_size = low_sizes[gains.argmax()]
    return float(gains.max()), float((values[best_size - 1] + values[best_size]) / 2)


def _total_entropy(n_positive: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    """Return the binary label entropy in bits, summed over all ``n_rows`` rows."""
    return sum(
        class_size * np.log2(n_rows / np.maximum(class_size, 1))
        for class_size in (n_positive, n_rows - n_positive)
    )
