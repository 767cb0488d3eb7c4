"""An inverted-file index with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Tolerance for float32 rounding error in squared distances.
ROUNDING_TOLERANCE = 1e-4
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser: encodes a unit vector as its nearest centroid plus a codeword per subspace.

    `codebooks` is indexed by subspace, codeword and coordinate.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, vectors: np.ndarray, lists: int, subspace_width: int, codewords: int
    ) -> Quantiser:
        """Fit on pre-shuffled unit `vectors` whose dimension is a multiple of `subspace_width`."""
        centroids = _fit_k_means(vectors, lists)
        # 100 samples per codeword are enough to train a low-dimensional codebook.
        vectors = vectors[: 100 * codewords]
        residuals = (
            vectors - centroids[_find_nearest_centroids(vectors, centroids, 1)[:, 0]]
        )
        subspaces = _split_subspaces(residuals, subspace_width)
        return cls(
            centroids,
            np.stack([_fit_k_means(subspace, codewords) for subspace in subspaces]),
        )

    def padded(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad `vectors` to the dimension of the index."""
        pad_width = self.centroids.shape[1] - vectors.shape[1]
        return np.pad(vectors.astype(np.float32), ((0, 0), (0, pad_width)))

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's `k` nearest inverted lists, starting with its assigned list."""
        return _find_nearest_centroids(vectors, self.centroids, k)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes and L2 reconstruction error."""
        subspaces = _split_subspaces(
            vectors - self.centroids[list_ids], self.codebooks.shape[2]
        )
        pairs = zip(subspaces, self.codebooks)
        codes = np.stack(
            [
                _find_nearest_centroids(subspace, codebook, 1)[:, 0]
                for subspace, codebook in pairs
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances using lookup tables.

        Rows are the encoded members of one inverted list; columns are the unquantised `queries`.
        """
        residuals = queries - self.centroids[list_id]
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        subspaces = _split_subspaces(residuals, self.codebooks.shape[2])
        for subspace, codebook, subspace_codes in zip(
            subspaces, self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subspace.T
            distances += lookup_table[subspace_codes]
        return distances

    def lists_within(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of lists (columns) that may have a member within `radius` of a vector (rows).

        A list's members all lie on its side of the hyperplane halfway between its centroid and the
        vector's assigned centroid. The vector's distance to that hyperplane is therefore a lower
        bound on its distance to any member.
        """
        squared_norms = (self.centroids**2).sum(axis=1)
        scores = squared_norms / 2 - vectors @ self.centroids.T
        margins = scores - np.take_along_axis(scores, list_ids[:, None], axis=1)
        centroid_sq_dists = (
            squared_norms[list_ids, None]
            + squared_norms
            - 2 * self.centroids[list_ids] @ self.centroids.T
        )
        return (
            margins
            <= radius * np.sqrt(np.maximum(centroid_sq_dists, 0) + ROUNDING_TOLERANCE)
            + ROUNDING_TOLERANCE
        )


def quantise_to_bytes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise unit vectors to int8 and return them with their L2 reconstruction errors."""
    quantised = np.rint(
        127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return quantised, np.linalg.norm(vectors - dequantise_from_bytes(quantised), axis=1)


def dequantise_from_bytes(quantised: np.ndarray) -> np.ndarray:
    """Reconstruct unit vectors from the int8 output of `quantise_to_bytes`."""
    vectors = quantised.astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subspaces(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.ascontiguousarray(vectors.reshape(len(vectors), -1, width).swapaxes(0, 1))


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    nearest = []
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        scores = (
            half_squared_norms - points[start : start + _ROW_BATCH_SIZE] @ centroids.T
        )
        nearest.append(
            scores.argmin(1)[:, None] if k == 1 else scores.argsort(1)[:, :k].copy()
        )
    return np.concatenate(nearest)


def _fit_k_means(
    points: np.ndarray, n_clusters: int, n_iterations: int = 10
) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(n_iterations):
        labels = _find_nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.transpose(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
