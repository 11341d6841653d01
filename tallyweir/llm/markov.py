"""Character-level Markov models of random strings and ordinary identifiers, as Spark expressions."""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = ascii_uppercase + ascii_lowercase + digits + "+/_=-"
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio, random versus ordinary, of each state transition."""

    log_ratios: Sequence[float]

    def log_likelihood_ratio(self, string: Column) -> Column:
        """Return the log-likelihood ratio of ``string`` in bits: positive if random is more likely."""
        log_ratios = F.from_json(
            F.lit(json.dumps(list(self.log_ratios))), "array<double>"
        )
        return F.aggregate(
            _transition_ids(string), F.lit(0.0), lambda acc, idx: acc + log_ratios[idx]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a model from transition counts in ``(string, is_random)`` rows, ignoring rows with nulls.

    Counts are aggregated in Spark, and at most two per character pair are collected to the driver.
    With no samples the two models are identical, so every log ratio is 0.
    """
    transitions = samples.dropna(subset=["string", "is_random"]).select(
        "is_random", F.explode(_transition_ids(F.col("string"))).alias("step")
    )
    counts, outgoing_counts = Counter(), Counter()
    for is_random, transition_id, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition_id] = count
        outgoing_counts[is_random, transition_id // _NUM_STATES] += count

    def log_prob(is_random: bool, transition_id: int) -> float:
        total = (
            outgoing_counts[is_random, transition_id // _NUM_STATES]
            + _SMOOTHING * _NUM_STATES
        )
        return math.log2((counts[is_random, transition_id] + _SMOOTHING) / total)

    log_ratios = (
        log_prob(True, idx) - log_prob(False, idx) for idx in range(_NUM_STATES**2)
    )
    return RandomnessModel(tuple(round(ratio, 4) for ratio in log_ratios))


def _transition_ids(string: Column) -> Column:
    """Return, for each character, the ID of the transition from the previous state to its own."""
    characters = F.regexp_extract_all(string, F.lit("(?s)."), 0)
    states = F.transform(
        characters, lambda character: F.instr(F.lit(ALPHABET), character)
    )
    return evaluate_once(
        states,
        lambda state_ids: F.transform(
            state_ids,
            lambda state, i: F.coalesce(F.get(state_ids, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        ),
    )


def evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` references it."""
    return F.transform(F.array(value), func)[0]
