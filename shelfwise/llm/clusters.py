"""Overlapping clustering of unit vectors with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook of k-means centroids, and a cluster is a pair of centroids.
A few thousand centroids thus give millions of clusters, and the first n of each codebook give n^2.
"""

from dataclasses import dataclass

import numpy as np

# Composite key of a cluster. Vectors are only compared within the same scope.
CLUSTER_KEY = ("scope", "cluster")
KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Codebooks:
    """Unit-length centroids for the even and the odd vector dimensions."""

    even: np.ndarray
    odd: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Fit spherical k-means separately on the even and odd dimensions of the sample."""
        return cls(
            _k_means(sample[:, ::2], num_centroids),
            _k_means(sample[:, 1::2], num_centroids),
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the training vectors."""
        return self.even.shape[1] + self.odd.shape[1]

    def nearest(self, vectors: np.ndarray, num_centroids: int, k: int) -> np.ndarray:
        """Return each vector's `k` nearest cluster ids, using the first `num_centroids` of each codebook."""
        even_ids, even_scores = _top_k(vectors[:, ::2] @ self.even[:num_centroids].T, k)
        odd_ids, odd_scores = _top_k(vectors[:, 1::2] @ self.odd[:num_centroids].T, k)
        cluster_ids = (
            even_ids[:, :, None] * num_centroids + odd_ids[:, None, :]
        ).reshape(len(vectors), -1)
        scores = (even_scores[:, :, None] + odd_scores[:, None, :]).reshape(
            len(vectors), -1
        )
        return np.take_along_axis(cluster_ids, _top_k(scores, k)[0], 1)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Zero rows stay zero."""
    epsilon = np.finfo(float).smallest_subnormal
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=epsilon)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), epsilon)


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return indices, np.take_along_axis(scores, indices, 1)


def _k_means(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = normalise_rows(sample[:num_centroids])
    for _ in range(KMEANS_ITERATIONS if len(sample) else 0):
        sums = centroids.copy()
        for batch in np.array_split(sample, len(sample) // 1024 + 1):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = normalise_rows(sums)
    return centroids
