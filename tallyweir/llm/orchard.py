"""Orchard's algorithm for exact nearest-neighbour search in a codebook.

Each entry has a neighbour list sorted by distance. A search scans the list of its current best entry
and switches to the list of any closer entry it finds. By the triangle inequality, it can stop once
the list exceeds twice the current best distance. See Orchard, "A fast nearest-neighbor search
algorithm", 1991. The search is vectorized over a batch of points and checks several entries per step.
"""

from typing import NamedTuple

import numpy as np

# Number of neighbour list entries checked per step.
_STRIDE = 16
# Batches are sized so that one step's candidates total at most this many vector components.
_COMPONENTS_PER_BATCH = 1 << 19


class NearestNeighbourResult(NamedTuple):
    """Each point's nearest ``entry``, squared ``distance`` and distance evaluations (``measured``)."""

    entry: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class OrchardIndex:
    """Nearest-neighbour index over a codebook with one integer vector per entry."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        norms = _squared_norms(entries)
        squared_distances = norms[:, None] + norms - 2 * entries @ entries.T
        neighbours = np.argsort(squared_distances, axis=1)
        # A neighbour can be nearest only if its squared distance / 4 is at most the best squared distance.
        lower_bounds = (
            np.take_along_axis(squared_distances, neighbours, axis=1) + 3
        ) // 4
        # Pad each list with unreachable sentinel entries so that it ends with a full stride of them.
        padding = ((0, 0), (0, -len(entries) % _STRIDE + _STRIDE))
        self._lists = np.pad(neighbours, padding).reshape(-1, _STRIDE)
        self._reach = np.pad(
            lower_bounds, padding, constant_values=2**63 - 1
        ).reshape(-1, _STRIDE)
        self._strides = len(self._lists) // len(entries)
        self._by_sum = np.argsort(entries.sum(axis=1))

    def nearest(self, points: np.ndarray) -> NearestNeighbourResult:
        """Find the exact nearest entry for each integer vector, breaking ties by lowest index."""
        batch_size = max(
            1, _COMPONENTS_PER_BATCH // (_STRIDE * max(points.shape[1], _STRIDE))
        )
        dtype = _smallest_exact_dtype(np.concatenate([points, self._entries]))
        tables = self._entries.astype(dtype), self._reach.astype(dtype)
        batch_results = [
            self._search(points[start : start + batch_size].astype(dtype), *tables)
            for start in range(0, len(points) or 1, batch_size)
        ]
        return NearestNeighbourResult(*map(np.concatenate, zip(*batch_results)))

    def _search(
        self, points: np.ndarray, entries: np.ndarray, lower_bounds: np.ndarray
    ) -> NearestNeighbourResult:
        num_entries = len(entries)
        ones = np.ones(points.shape[1], points.dtype)
        buffer = np.empty((2, len(points) * _STRIDE, len(ones)), points.dtype)
        unvisited = np.ones(len(points) * num_entries, bool)

        def visit(point_idx: np.ndarray, entry_idx: np.ndarray) -> np.ndarray:
            unvisited[point_idx * num_entries + entry_idx] = False
            diffs = points.take(point_idx, 0, buffer[0, : len(point_idx)], "clip")
            diffs -= entries.take(entry_idx, 0, buffer[1, : len(point_idx)], "clip")
            return np.square(diffs, out=diffs) @ ones

        active = np.arange(len(points))
        best = self._first_guess(points)
        best_dist = visit(active, best)
        cursor = best * self._strides
        while len(active):
            neighbours = self._lists.take(cursor[active], 0)
            within_bound = (
                lower_bounds.take(cursor[active], 0) <= best_dist[active, None]
            )
            candidates = np.flatnonzero(
                within_bound
                & unvisited.take(neighbours + active[:, None] * num_entries)
            )
            point_idx, entry_idx = active.take(candidates // _STRIDE), neighbours.take(
                candidates
            )
            dist = visit(point_idx, entry_idx)

            closer_or_tied = np.flatnonzero(dist <= best_dist.take(point_idx))
            point_idx, entry_idx, dist = (
                point_idx[closer_or_tied],
                entry_idx[closer_or_tied],
                dist[closer_or_tied],
            )
            prev_best = best[point_idx]
            best[point_idx[dist < best_dist[point_idx]]] = num_entries
            np.minimum.at(best_dist, point_idx, dist)
            np.minimum.at(
                best,
                point_idx,
                np.where(dist == best_dist[point_idx], entry_idx, num_entries),
            )

            updated = point_idx[best[point_idx] != prev_best]
            cursor[active] += 1
            cursor[updated] = best[updated] * self._strides
            active = active[lower_bounds[cursor[active], 0] <= best_dist[active]]
        num_pruned = np.count_nonzero(unvisited.reshape(-1, num_entries), axis=1)
        return NearestNeighbourResult(
            best, best_dist.astype(np.int64), num_entries - num_pruned
        )

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Pick a starting entry for each point, one with a similar component sum."""
        sums = self._entries.sum(axis=1)[self._by_sum]
        return self._by_sum.take(np.searchsorted(sums, points.sum(axis=1)), mode="clip")


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _smallest_exact_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents the squared distance between any two vectors exactly."""
    max_squared_distance = 4 * int(_squared_norms(vectors).max())
    if max_squared_distance < 2**24:
        return np.float32
    return np.float64 if max_squared_distance < 2**53 else np.int64
