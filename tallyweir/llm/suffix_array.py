"""An enhanced suffix array, built with vectorized NumPy operations.

The suffix array, its inverse and the LCP array replace a suffix tree: each node corresponds to an
interval of the array and is never materialized. See Abouelhoda, Kurtz and Ohlebusch, "Replacing
suffix trees with enhanced suffix arrays", 2004. Memory usage is linear in the sequence length,
even for highly repetitive input.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Maximum symbol comparisons per iteration of :func:`match_lengths`, unless there are more pairs.
_COMPARISONS_PER_BATCH = 1 << 20


class Children(NamedTuple):
    """Child intervals ``[first, end)`` of the LCP intervals ``[parent_first, parent_end)``.

    All suffixes in a parent share a prefix of length ``depth``; those in a child share a longer one.
    """

    first: np.ndarray
    end: np.ndarray
    parent_first: np.ndarray
    parent_end: np.ndarray
    depth: np.ndarray

    def take(self, indices: np.ndarray) -> "Children":
        return Children(*[column[indices] for column in self])


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with its inverse and LCP array.

    The suffix at ``starts[r]`` has rank ``r``, and ``ranks`` is the inverse permutation. ``lcp[r]``
    is the length of the longest common prefix of the suffixes with ranks ``r - 1`` and ``r``; the
    LCP array has a 0 at both ends.
    """

    starts: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the suffix array of integer ``symbols``, which must end with a unique sentinel."""
        starts, ranks = _build_suffix_array(symbols)
        return cls(starts, ranks, _build_lcp_array(symbols, starts, ranks))

    def smaller_children(self) -> Children:
        """Return the light children (all but one largest child) of every non-root LCP interval.

        Each is at most half the size of its parent, so a suffix belongs to O(log n) of them.
        """
        lcp, n = self.lcp, len(self.starts)
        splits = np.flatnonzero(lcp)
        first = _last_index_below(lcp, splits, lcp[splits])
        end = n - _last_index_below(lcp[::-1], n - splits, lcp[splits])
        # An interval with k children has k - 1 splits. Group them by interval, in ascending order.
        order = np.argsort(first * (n + 1) + end, kind="stable")
        splits = splits[order]
        first = first[order]
        end = end[order]
        is_group_start = _differs_from_previous(first) | _differs_from_previous(end)
        group_starts = np.flatnonzero(is_group_start)
        interval_ids = np.cumsum(is_group_start) - 1

        right_child_ends = np.where(
            np.roll(is_group_start, -1), end, np.roll(splits, -1)
        )
        split_indices = np.concatenate([group_starts, np.arange(len(splits))])
        children = Children(
            np.concatenate([first[group_starts], splits]),
            np.concatenate([splits[group_starts], right_child_ends]),
            first[split_indices],
            end[split_indices],
            lcp[splits[split_indices]],
        )
        weights = (children.end - children.first) * (n + 1) + children.first
        max_weights = np.zeros(len(group_starts), np.int64)
        np.maximum.at(max_weights, interval_ids[split_indices], weights)
        return children.take(
            np.flatnonzero(weights < max_weights[interval_ids[split_indices]])
        )


def match_lengths(
    symbols: np.ndarray, positions_a: np.ndarray, positions_b: np.ndarray, step: int
) -> np.ndarray:
    """Return the longest common extension of each pair of distinct positions.

    ``step`` is 1 to compare rightwards or -1 to compare leftwards. The sequence must end with a
    unique sentinel on that side.
    """
    lengths = np.zeros(len(positions_a), np.int64)
    pending = np.arange(len(positions_a))
    window_size = 1
    while len(pending):
        offsets = step * (lengths[pending, None] + np.arange(window_size))
        symbols_a = symbols.take(positions_a[pending, None] + offsets, mode="clip")
        mismatches = symbols_a != symbols.take(
            positions_b[pending, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(
            has_mismatch, mismatches.argmax(axis=1), window_size
        )
        pending = pending[~has_mismatch]
        window_size = max(
            1, min(2 * window_size, _COMPARISONS_PER_BATCH // max(len(pending), 1))
        )
    return lengths


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    n = len(symbols)
    starts = np.arange(n)
    ranks = np.empty(n, np.int64)
    tied = np.arange(n)
    sort_keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(sort_keys)
        suffixes = starts[tied][order]
        is_group_start = _differs_from_previous(sort_keys[order])
        starts[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        sort_keys = ranks[suffixes] * n + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return starts, ranks


def _build_lcp_array(
    symbols: np.ndarray, starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Build the LCP array, comparing symbols only for irreducible LCP values.

    Every other value follows from that of the suffix one symbol longer. The irreducible values sum
    to O(n log n). See Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009.
    """
    positions = np.arange(len(symbols))
    predecessors = starts[ranks - 1]
    irreducible = np.flatnonzero(
        (np.roll(symbols, 1) != symbols[predecessors - 1]) & (ranks > 0)
    )
    match_ends = positions.copy()
    match_ends[irreducible] += match_lengths(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return np.append((np.maximum.accumulate(match_ends) - positions)[starts], 0)


def _last_index_below(
    values: np.ndarray, ends: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the last index at or before each end whose value is below the corresponding limit.

    ``values[0]`` must be below every limit.
    """
    indices = ends.copy()
    pending = np.flatnonzero(values[ends] >= limits)
    if len(pending):
        pair_minima = np.minimum(values[:-1:2], values[1::2])
        limits = limits[pending]
        right_indices = (
            2 * _last_index_below(pair_minima, (ends[pending] - 1) // 2, limits) + 1
        )
        indices[pending] = right_indices - (values[right_indices] >= limits)
    return indices


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
