"""An inverted-file product quantizer (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from dataclasses import dataclass

import numpy as np

# Upper bound on the float32 rounding error in a squared distance between unit vectors.
ROUNDING_TOLERANCE = 1e-4

_CODEBOOK_SIZE = 256
_ITERATIONS = 8
_BATCH_SIZE = 1024
_ROWS_PER_CODE = 32


@dataclass(frozen=True)
class Quantizer:
    """Assigns each vector to its nearest centroid's inverted list and encodes the residual in one byte per subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, num_subspaces: int, min_spacing: float
    ) -> "Quantizer":
        """Train on a shuffled sample. Centroids stay ``min_spacing`` apart so that a tight cluster maps to one list."""
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, num_lists)
        keep_mask = np.ones(len(centroids), bool)
        for i, centroid in enumerate(centroids):
            if keep_mask[i]:
                keep_mask[i + 1 :] &= (
                    np.linalg.norm(centroids[i + 1 :] - centroid, axis=1) >= min_spacing
                )
        centroids = centroids[keep_mask]
        subsample = sample[: _CODEBOOK_SIZE * _ROWS_PER_CODE]
        residuals = subsample - centroids[_nearest_centroids(subsample, centroids)]
        parts = np.array_split(residuals, min(num_subspaces, sample.shape[1]), axis=1)
        return cls(centroids, [_k_means(part, _CODEBOOK_SIZE) for part in parts])

    def probe(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and a mask of the lists to probe.

        A list is probed if its boundary with the assigned list is within ``radius / 2`` of the vector. The segment
        between vectors in different lists crosses the hyperplane midway between their centroids, so for any two
        vectors at most ``radius`` apart, at least one probes the other's list.
        """
        sq_dists = _squared_distances(vectors, self.centroids)
        list_ids = sq_dists.argmin(axis=1)
        centroid_dists = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return (
            list_ids,
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            <= radius * centroid_dists + ROUNDING_TOLERANCE,
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals and each vector's L2 reconstruction error."""
        parts = self._parts(vectors - self.centroids[list_ids])
        codes = [_nearest_centroids(part, codebook) for part, codebook in parts]
        sq_errors = sum(
            ((part - codebook[code]) ** 2).sum(axis=1)
            for (part, codebook), code in zip(parts, codes)
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(sq_errors)

    def tables(self, queries: np.ndarray, list_id: int) -> list[np.ndarray]:
        """Build a list's squared-distance lookup table per subspace, indexed by code and unquantized query."""
        return [
            _squared_distances(codebook, part)
            for part, codebook in self._parts(queries - self.centroids[list_id])
        ]

    @staticmethod
    def look_up(tables: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
        """Return asymmetric squared distances from encoded vectors (rows) to the queries in ``tables`` (columns)."""
        sq_dists = tables[0][codes[:, 0]]
        for table, code in zip(tables[1:], codes.T[1:]):
            sq_dists += table[code]
        return sq_dists

    def _parts(self, residuals: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(
            zip(np.array_split(residuals, len(self.codebooks), axis=1), self.codebooks)
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_dists = (-2 * left) @ right.T
    sq_dists += (left**2).sum(axis=1)[:, None]
    sq_dists += (right**2).sum(axis=1)
    return np.maximum(sq_dists, 0, out=sq_dists)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _BATCH_SIZE + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = vectors[:num_clusters].copy()
    for _ in range(_ITERATIONS):
        assignments = _nearest_centroids(vectors, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
