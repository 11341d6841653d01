"""Best-fit decreasing bin packing over a histogram of lengths.

Items of equal length are interchangeable, as are bins with equal free space, so the algorithm
processes them in bulk. It produces the same packing as placing items one at a time, but its time
and memory depend only on the capacity, not on the number of items.
See Ding et al., "Fewer truncations improve language modeling", 2024.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """The bin assignment for ``items`` items of equal ``length``, starting at rank ``first_rank``.

    Consecutive bins from ``first_bin`` each hold ``per_bin`` items, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of consecutive bins, indexed by free space in a segment tree.

    Leaf ``r`` holds ``r`` if some bin has that much free space and 0 otherwise; each internal node
    holds the maximum of its subtree. Best-fit lookups and leaf updates take logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = {}

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None if no open bin fits it."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return self._tree[node]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs.setdefault(free_space, []).append(bins)
            self._set(free_space, free_space)

    def take(self, free_space: int) -> range:
        """Remove and return one range of bins with the given free space."""
        bins = self._runs[free_space].pop()
        if not self._runs[free_space]:
            self._set(free_space, 0)
        return bins

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``counts[length]`` items of each length from 1 to ``capacity`` into 0-indexed bins."""
    open_bins, next_bin = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"An item of length {length} does not fit a bin of {capacity}"
            )
        rank = 0
        while remaining := counts[length] - rank:
            free_space = open_bins.tightest(length)
            # Adding an item makes the bin an even better fit, so it gets as many items as it holds.
            per_bin = min((free_space or capacity) // length, remaining)
            bins_needed = remaining // per_bin
            if free_space:
                bins = open_bins.take(free_space)
            else:
                free_space = capacity
                bins = range(next_bin, next_bin + bins_needed)
                next_bin += bins_needed
            filled_bins = bins[:bins_needed]
            num_items = len(filled_bins) * per_bin
            yield Placement(
                length,
                rank,
                num_items,
                filled_bins.start,
                per_bin,
                capacity - free_space,
            )
            rank += num_items
            open_bins.add(free_space, bins[bins_needed:])
            open_bins.add(free_space - per_bin * length, filled_bins)
