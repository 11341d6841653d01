"""Detect and collapse periodic runs, i.e. spans where a text repeats the same word sequence.

A square (tandem repeat) ``ww`` is branching if the next word differs from the first word of ``w``.
The suffixes starting at its two halves then fall in different children of the LCP interval of
``w``, so checking the suffixes of the smaller children finds every branching square. Every run ends
in one, and left-rotating that square recovers the run. See Stoye and Gusfield, "Simple and flexible
detection of contiguous repeats using a suffix tree", 2002. Each text is processed within its input
partition, so no shuffle is needed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.suffix_array import SuffixArray, match_lengths
from tallyweir.llm.texts import sizes_to_bounds, map_texts, segment_ids
from tallyweir.llm.words import Words

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Approximate number of suffixes checked per batch.
_TESTED_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class RepetitionThresholds:
    """A run is reported if it has at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run has at least two periods")


def find_periodic_runs(
    docs: DataFrame,
    thresholds: RepetitionThresholds = RepetitionThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text with each run reduced to its first period.

    A run is a maximal periodic span of words, and ``period`` is its smallest period. ``start``
    (zero-based) and ``length`` are measured in words. Runs are sorted by start and then period.
    They may overlap or nest, and a word is dropped if it is a repeat in any of them. The remaining
    words are joined with single spaces. Words are compared exactly. A text with no words has no
    runs and collapses to an empty string.
    """
    result = map_texts(lambda texts: _search(texts, thresholds), _RESULT_SCHEMA, text)
    return docs.withColumn("runs", result).withColumns(
        {"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")}
    )


def build_run_report(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, run count, most repetitive run, and run and text digests.

    The most repetitive run has the highest exponent (length / period), with ties broken by lowest
    start and then period. Its four columns are null if the text has no runs.
    """
    has_higher_exponent = "run.length * best.period > best.length * run.period"
    top_run = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_higher_exponent}, run, best))"
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        find_periodic_runs(docs.select("doc_id", "text"), thresholds)
        .withColumn("strongest", F.expr(top_run))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length DIV strongest.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def compute_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and periods of all runs in a sequence of non-negative integers."""
    with_sentinels = np.concatenate([[-1], symbols, [-2]])
    ends, periods = _find_branching_squares(with_sentinels)
    # Squares with periods q, 2q, 3q, ... that end at the same position belong to one run. By the
    # periodicity lemma, no other square ending there has a period between two of theirs.
    is_power = np.zeros(len(ends), bool)
    same_end_idx = np.flatnonzero(ends[1:] == ends[:-1]) + 1
    longer = periods[same_end_idx]
    shorter = periods[same_end_idx - 1]
    is_power[same_end_idx] = longer % (longer - shorter) == 0
    ends = ends[~is_power]
    periods = periods[~is_power]
    rotations = match_lengths(
        with_sentinels, ends - 2 * periods - 1, ends - periods - 1, -1
    )
    lengths = 2 * periods + rotations
    return ends - lengths - 1, lengths, periods


def _find_branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ends and periods of all branching squares, sorted by end and then period."""
    suffix_array = SuffixArray.of(symbols)
    num_symbols = len(symbols)
    children = suffix_array.smaller_children()
    sizes = children.end - children.first
    batch_starts = (
        np.flatnonzero(np.diff(sizes_to_bounds(sizes)[:-1] // _TESTED_AT_ONCE)) + 1
    )
    squares = []
    for low, high in pairwise([0, *batch_starts, len(sizes)]):
        bounds = sizes_to_bounds(sizes[low:high])
        child_idx = segment_ids(bounds)
        child = children.take(low + child_idx)
        positions = suffix_array.starts[
            child.first + np.arange(len(child_idx)) - bounds[child_idx]
        ]
        for candidates in (positions + child.depth, positions - child.depth):
            # Negative positions are clipped to the leading sentinel, which is in no interval.
            rank = suffix_array.ranks.take(candidates, mode="clip")
            in_parent = (child.parent_first <= rank) & (rank < child.parent_end)
            hits = np.flatnonzero(
                in_parent & ((rank < child.first) | (child.end <= rank))
            )
            period = child.depth[hits]
            squares.append(
                (np.maximum(positions[hits], candidates[hits]) + period) * num_symbols
                + period
            )
    return np.divmod(np.unique(np.concatenate(squares)), num_symbols)


def _search(texts: pa.Array, thresholds: RepetitionThresholds) -> pa.Array:
    """Find and collapse the runs in a batch of texts using a single suffix array.

    Each text gets a disjoint set of symbols, so a run cannot span two texts.
    """
    words = Words.of(texts)
    starts, lengths, periods = compute_runs(words.numbered_within(words.bounds))
    min_lengths = np.maximum(thresholds.min_words, thresholds.min_repeats * periods)
    selected = np.flatnonzero(lengths >= min_lengths)
    selected = selected[np.lexsort((periods[selected], starts[selected]))]
    starts = starts[selected]
    lengths = lengths[selected]
    periods = periods[selected]

    num_boundaries = len(words.codes) + 1
    repeat_starts = np.bincount(starts + periods, minlength=num_boundaries)
    keep_mask = (
        np.cumsum(
            repeat_starts - np.bincount(starts + lengths, minlength=num_boundaries)
        )[:-1]
        == 0
    )
    kept_words = _lists(
        sizes_to_bounds(keep_mask)[words.bounds],
        words.vocabulary.take(words.codes[keep_mask]),
    )

    run_bounds = np.searchsorted(starts, words.bounds)
    relative_starts = starts - words.bounds[segment_ids(run_bounds)]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)
    return pa.StructArray.from_arrays(
        [_lists(run_bounds, runs), pc.binary_join(kept_words, " ")],
        ["runs", "collapsed"],
    )


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
