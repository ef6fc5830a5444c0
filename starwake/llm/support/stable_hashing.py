"""Locality-sensitive hashing (LSH) with 2-stable projections (Datar et al., 2004) and multi-probe (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Candidates shortlisted by expected score per requested probe. Each query then reranks them by actual score.
_SHORTLIST_FACTOR = 3


@dataclass(frozen=True)
class StableHashes:
    """LSH tables whose buckets are grid cells: each hash quantizes a Gaussian projection into fixed-width slots.

    A bucket key is a random linear combination of its slots, so computing an adjacent bucket's key takes one addition.
    The arrays are indexed by table and hash. A table with no hashes has a single bucket.
    """

    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(
        cls, dimension: int, num_tables: int, hashes: int, slot_width: float, seed: int
    ) -> "StableHashes":
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((num_tables, hashes, dimension)) / slot_width,
            rng.random((num_tables, hashes)),
            rng.integers(1 << 62, size=(num_tables, hashes)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys, indexed by vector and table."""
        return self._keys(np.floor(self._coordinates(vectors)))

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` bucket keys per vector and table, with those likeliest to hold a neighbor first.

        Perturbed buckets are ranked by the sum of squared distances to the slot boundaries crossed, because a larger
        sum makes a neighbor less likely. The vector's own bucket comes first.
        """
        coordinates = self._coordinates(vectors)
        slots = np.floor(coordinates)
        distances = np.concatenate(
            [coordinates - slots, slots + 1 - coordinates], axis=2
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        boundary_order = distances.argsort(axis=2, kind="stable")
        perturbations = _perturbations(self.shifts.shape[1], _SHORTLIST_FACTOR * count)
        scores = (
            np.take_along_axis(distances, boundary_order, axis=2) ** 2 @ perturbations
        )
        keys = (
            self._keys(slots)[..., None]
            + np.take_along_axis(key_deltas, boundary_order, axis=2) @ perturbations
        )
        return np.take_along_axis(keys, scores.argsort(axis=2)[..., :count], axis=2)

    def _coordinates(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(vectors, self.projections, axes=(1, 2)) + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.multipliers).sum(axis=2)


@lru_cache(maxsize=16)
def _perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets with the lowest expected scores, as columns of a binary matrix.

    Boundaries are indexed by distance from the query, so ``j`` and ``2 * hashes - 1 - j`` are opposite sides of one
    slot and are mutually exclusive. Each set is generated from a lower-scoring one by incrementing its last boundary
    (shift) or appending the next boundary (expand).
    """
    ranks = np.arange(1, hashes + 1)
    mean = ranks / (2 * (hashes + 1))
    mean_square = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_scores = [*mean_square, *(1 - 2 * mean + mean_square)[::-1]]
    selected: list[tuple[int, ...]] = [()]
    heap = [(expected_scores[0], (0,))] if hashes else []
    while heap and len(selected) < count:
        score, boundaries = heapq.heappop(heap)
        *prefix, last = boundaries
        is_valid = len(expected_scores) - 1 - last not in prefix
        if is_valid:
            selected.append(boundaries)
        if last + 1 < len(expected_scores):
            heapq.heappush(
                heap,
                (
                    score - expected_scores[last] + expected_scores[last + 1],
                    (*prefix, last + 1),
                ),
            )
            if is_valid:
                heapq.heappush(
                    heap, (score + expected_scores[last + 1], (*boundaries, last + 1))
                )
    matrix = np.zeros((len(expected_scores), len(selected)), np.int64)
    for i, boundaries in enumerate(selected):
        matrix[list(boundaries), i] = 1
    return matrix
