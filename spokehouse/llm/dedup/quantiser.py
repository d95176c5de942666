"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CODEWORDS = 256
KMEANS_ITERATIONS = 8
# Number of rows whose distances to all centroids are held in memory at once.
ROWS_PER_BATCH = 1024
CODEBOOK_TRAINING_ROWS = 8192
TRIAL_PAIRS = 8192
# Allows for single-precision rounding error.
ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model. ``centroids`` has one row per list, and ``codebooks`` has shape (subspace, codeword, component).

    A vector probes its assigned list (that of its nearest centroid) and every list whose boundary is within ``margin``.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        subspaces: int,
        radius: float,
        recall: float,
    ) -> Quantiser:
        """Train for a target ``recall`` at distance ``radius``. The dimension must be divisible by ``subspaces``."""
        rng = np.random.default_rng(0)
        centroids = np.unique(_kmeans(sample, lists, rng), axis=0)
        codebook_sample = sample[:CODEBOOK_TRAINING_ROWS]
        residuals = (
            codebook_sample - centroids[_nearest_centroids(codebook_sample, centroids)]
        )
        codebooks = np.stack(
            [
                _kmeans(subvectors, CODEWORDS, rng)
                for subvectors in np.hsplit(residuals, subspaces)
            ]
        )
        quantiser = cls(centroids, codebooks)
        return replace(
            quantiser,
            margin=quantiser._needed_margin(sample, radius, recall, rng)
            + ROUNDING_TOLERANCE,
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def borders(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and its distance to the hyperplane bisecting that and each other list."""
        distances = _squared_distances(vectors, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids).clip(
                ROUNDING_TOLERANCE**2
            )
        )
        return list_ids, (distances - distances.min(axis=1, keepdims=True)) / (
            2 * centroid_distances
        )

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each vector's residual as one byte per subspace. Return the codes and reconstruction errors."""
        residuals = vectors - self.centroids[lists]
        subvectors = np.hsplit(residuals, len(self.codebooks))
        codes = np.column_stack(
            list(map(_nearest_centroids, subvectors, self.codebooks))
        ).astype(np.uint8)
        return codes, np.linalg.norm(residuals - self._decode(codes), axis=1)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared asymmetric distances from a list's codes (rows) to exact queries, using lookup tables."""
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        total = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, subcodes in zip(
            self.codebooks, np.hsplit(residuals, codes.shape[1]), codes.T, strict=True
        ):
            total += _squared_distances(codebook.astype(np.float32), subvectors)[
                subcodes
            ]
        return total

    def _decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                codebook[subcodes]
                for codebook, subcodes in zip(self.codebooks, codes.T, strict=True)
            ]
        )

    def _needed_margin(
        self, sample: np.ndarray, radius: float, recall: float, rng: np.random.Generator
    ) -> float:
        """Estimate the margin from synthetic neighbours at exactly ``radius``, along directions the sample varies in.

        A pair is found if either vector probes the other's assigned list. Their distances to the boundary between the
        two lists sum to at most the radius, so a margin of half the radius guarantees full recall.
        """
        if recall >= 1 or len(self.centroids) == 1:
            return radius / 2
        margins = []
        for _ in range(TRIAL_PAIRS // ROWS_PER_BATCH):
            anchors, sample_a, sample_b = rng.choice(sample, (3, ROWS_PER_BATCH))
            tangents = sample_a - sample_b
            tangents = normalize_rows(
                tangents - anchors * (tangents * anchors).sum(axis=1, keepdims=True)
            )
            cosine = 1 - radius**2 / 2
            neighbours = cosine * anchors + np.sqrt(1 - cosine**2) * tangents
            (anchor_lists, anchor_dists), (neighbour_lists, neighbour_dists) = (
                self.borders(anchors),
                self.borders(neighbours),
            )
            row_ids = np.arange(ROWS_PER_BATCH)
            margins.append(
                np.minimum(
                    anchor_dists[row_ids, neighbour_lists],
                    neighbour_dists[row_ids, anchor_lists],
                )
            )
        return float(np.quantile(margins, recall))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. All-zero rows are left unchanged."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=1, keepdims=True)
        - 2 * left @ right.T
        + (right**2).sum(axis=1)
    )


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = (centres**2).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(batch @ centres.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(vectors, min(num_clusters, len(vectors)), replace=False)
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest_centroids(vectors, centres)
        cluster_sizes = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, component, len(centres)) for component in vectors.T]
        )
        centres = np.where(cluster_sizes > 0, sums / cluster_sizes.clip(1), centres)
    return centres
