"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

Each shingle is modelled as a Poisson process with its weight as the rate. Each arrival is assigned
to a random signature slot, and each slot keeps the shingle that arrives first. The probability that
two texts match in a slot equals their probability Jaccard similarity. See Ertl, "ProbMinHash: a
class of locality-sensitive hash algorithms for the (probability) Jaccard similarity", 2020.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyweir.llm.hashing import GOLDEN_RATIO_64, mix64
from tallyweir.llm.texts import sizes_to_bounds, segment_ids
from tallyweir.llm.words import Words

SLOT_TYPE = np.dtype("<u2")
_HALF_WORD_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_EMPTY_SLOT = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF_WORD_BITS
_TEXTS_PER_BATCH = 128


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes and counts for a batch of texts.

    The hashes of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``, deduplicated and sorted.
    """

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build lowercased shingles of ``width`` words. A shorter text yields a single shingle."""
        words = Words.of(texts)
        word_counts = np.diff(words.bounds)
        padded_bounds = sizes_to_bounds(np.maximum(word_counts, width))
        padded = np.zeros(padded_bounds[-1] + width, np.uint64)
        shifts = np.repeat(padded_bounds[:-1] - words.bounds[:-1], word_counts)
        padded[np.arange(len(words.codes)) + shifts] = words.hashes()
        window_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes = mix64(window_hashes)

        sorted_hashes = [
            np.sort(window_hashes[a : b - width + 1])
            for a, b in pairwise(padded_bounds.tolist())
        ]
        bounds = sizes_to_bounds([len(text_hashes) for text_hashes in sorted_hashes])
        hashes = np.concatenate([window_hashes[:0], *sorted_hashes])
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        first_idx = np.flatnonzero(is_first)
        return cls(
            hashes[first_idx[:-1]],
            np.diff(first_idx),
            np.searchsorted(first_idx, bounds),
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit digests per text, equal for texts with the same shingles and counts."""
        counts = self.counts.astype(np.uint64)
        return tuple(
            np.add.reduceat(values * counts, self.bounds[:-1]).view(np.int64)
            for values in (self.hashes, mix64(self.hashes))
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature per text; each slot holds 16 bits of its earliest shingle's hash."""
        weights = compute_shingle_weights(self.counts).astype(np.float32)
        batches = [np.empty((0, num_slots), SLOT_TYPE)]
        for batch_start in range(0, len(self.bounds) - 1, _TEXTS_PER_BATCH):
            bounds = self.bounds[batch_start : batch_start + _TEXTS_PER_BATCH + 1]
            span = slice(bounds[0], bounds[-1])
            hashes = self.hashes[span]
            local_bounds = bounds - bounds[0]
            batches.append(
                _compute_first_arrivals(hashes, weights[span], local_bounds, num_slots)
            )
        return np.concatenate(batches)

    def weighted(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[span], compute_shingle_weights(self.counts[span])


def compute_shingle_weights(counts: np.ndarray) -> np.ndarray:
    """Weight each shingle by 1 + ln(count), so a frequently repeated line does not dominate."""
    return 1 + np.log(counts)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the exact probability Jaccard similarity of two ``(sorted hashes, weights)`` sets.

    This is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the shared shingles ``i``, and
    equals the standard Jaccard similarity when no shingle repeats. After sorting by ``x / y``, the
    first term is the maximum for all ``j >= i``, so cumulative sums give every inner sum at once.
    """
    (left_hashes, all_x), (right_hashes, all_y) = left, right
    positions = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    x = all_x[is_shared]
    y = all_y[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = all_x.sum() - np.cumsum(x) + x
    y_prefix_sums = all_y.sum() - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def _compute_first_arrivals(
    hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray, num_slots: int
) -> np.ndarray:
    """Find the earliest shingle in each slot by sampling arrivals in batches of increasing size.

    A shingle is pruned once its latest arrival is later than every slot of its text.
    """
    # Each entry packs the arrival time into the high bits and the shingle hash into the low bits,
    # so the minimum entry is the earliest arrival.
    earliest = np.full((len(bounds) - 1, num_slots), _EMPTY_SLOT)
    text_idx = segment_ids(bounds)
    elapsed = np.zeros(len(hashes))
    num_drawn = 0
    while len(hashes):
        batch_size = max(1, num_drawn // 2)
        random_bits = mix64(
            np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + hashes
        )
        interarrival_times = -np.log(
            ((random_bits >> _HALF_WORD_BITS).astype(np.float64) + 0.5) / 2**32
        )
        unit_times = elapsed + np.cumsum(interarrival_times, axis=0)
        times = unit_times.astype(np.float32) / weights
        slot = (
            (random_bits & _LOW_HALF_MASK) * np.uint64(num_slots) >> _HALF_WORD_BITS
        ).view(np.int64)
        entries = (
            times.view(np.uint32).astype(np.uint64) << _HALF_WORD_BITS
            | hashes & _LOW_HALF_MASK
        )
        np.minimum.at(
            earliest.reshape(-1), (text_idx * num_slots + slot).ravel(), entries.ravel()
        )

        cutoff_times = (
            (earliest.max(axis=1) >> _HALF_WORD_BITS).astype(np.uint32).view(np.float32)
        )
        active = np.flatnonzero(times[-1] <= cutoff_times[text_idx])
        hashes = hashes[active]
        weights = weights[active]
        text_idx = text_idx[active]
        elapsed = unit_times[-1, active]
        num_drawn = num_drawn + batch_size
    return earliest.astype(SLOT_TYPE)
