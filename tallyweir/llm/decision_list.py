"""Ordered lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples not covered by earlier rules, adding one condition
at a time by information gain, and is then pruned on the remaining third. One candidate is grown per
starting feature, and the one with the best margin-adjusted coverage is appended to the list.
See Fürnkranz and Widmer, "Incremental reduced error pruning", 1994, and Cohen, "Fast
effective rule induction", 1995.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]

_MAX_CONDITIONS = 4
# Desired margin on each side of a threshold, in standard deviations of the feature.
_MARGIN = 0.25
_FALSE_POSITIVE_PENALTY = 4


class Condition(NamedTuple):
    """A threshold test: ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of feature names to NumPy arrays or Spark columns."""
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules that identify positive rows; the first matching rule applies."""

    rules: Sequence[Rule] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _evaluate_rule(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Add rules covering the positives until one falls below ``min_support`` or ``min_precision``.

    Returns an empty list if there are no positive examples or no negative examples.
    """
    rules = []
    margins = {
        name: _MARGIN * values.std() for name, values in examples.items() if len(values)
    }
    while labels.any() and not labels.all():
        grow_mask = _stratified_train_mask(labels)
        grow_set, prune_set = (
            (_select_examples(examples, mask), labels[mask])
            for mask in (grow_mask, ~grow_mask)
        )
        grown_rules = [_grow_rule(*grow_set, first=name) for name in examples]
        candidates = [_prune_rule(rule, *prune_set) for rule in grown_rules if rule]
        if not candidates:
            break
        rule = max(
            candidates,
            key=lambda candidate: _coverage_with_margin(
                candidate, examples, labels, margins
            ),
        )
        covered = _evaluate_rule(rule, examples)
        if (
            labels[covered].sum() < min_support
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples, labels = _select_examples(examples, ~covered), labels[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, labels: np.ndarray, first: str) -> Rule:
    rule = ()
    while not labels.all() and len(rule) < _MAX_CONDITIONS:
        feature_names = examples if rule else [first]
        candidates = [
            _find_best_condition(name, examples[name], labels) for name in feature_names
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return rule


def _coverage_with_margin(
    rule: Rule, examples: Examples, labels: np.ndarray, margins: Mapping[str, float]
) -> float:
    """Score a rule by its true positives, with a penalty for false positives.

    True positives are counted with thresholds tightened by the margin, and false positives with
    thresholds relaxed by it.
    """

    def evaluate_shifted(direction: int) -> np.ndarray:
        offsets = [
            direction * margins[cond.statistic] * (1 if cond.above else -1)
            for cond in rule
        ]
        shifted_rule = [
            cond._replace(threshold=cond.threshold + offset)
            for cond, offset in zip(rule, offsets)
        ]
        return _evaluate_rule(shifted_rule, examples)

    true_pos = evaluate_shifted(1)[labels].sum()
    false_pos = evaluate_shifted(-1)[~labels].sum()
    return true_pos * true_pos / (true_pos + _FALSE_POSITIVE_PENALTY * false_pos + 1)


def _find_best_condition(feature_name: str, values: np.ndarray, labels: np.ndarray):
    """Return ``(gain, gap, condition)`` for the condition with the highest FOIL gain on a feature.

    ``gap`` is the distance between the values on either side of the threshold, in standard
    deviations.
    """
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(np.diff(values) > 0)
    if not len(split_indices):
        return 0.0, 0.0, None
    positives = np.stack(
        [cum_positives[split_indices], cum_positives[-1] - cum_positives[split_indices]]
    )
    sizes = np.stack([split_indices + 1, len(values) - split_indices - 1])
    gains = positives * np.log2(np.maximum(positives, 0.5) / sizes / labels.mean())
    above, best_idx = np.unravel_index(np.argmax(gains), gains.shape)
    low = values[split_indices[best_idx]]
    high = values[split_indices[best_idx] + 1]
    condition = Condition(feature_name, bool(above), float((low + high) / 2))
    return float(gains[above, best_idx]), float((high - low) / values.std()), condition


def _prune_rule(rule: Rule, examples: Examples, labels: np.ndarray) -> Rule:
    """Drop trailing conditions to maximize the rule's smoothed precision on held-out examples."""

    def smoothed_precision(prefix: Rule) -> float:
        covered_labels = labels[_evaluate_rule(prefix, examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(len(rule), 0, -1)), key=smoothed_precision
    )


def _stratified_train_mask(labels: np.ndarray) -> np.ndarray:
    return np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 != 0


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
