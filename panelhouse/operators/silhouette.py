"""Mean silhouette scores using Euclidean distance, computed in time linear in the number of points.

A point's score is `(b - a) / max(a, b)`, where a is its mean distance to the rest of its cluster and b is its
lowest mean distance to another cluster. Computing all pairwise distances takes quadratic time, and MLlib's
evaluator avoids that only by using squared distances, which is a different metric.

Instead, each cluster is split into micro-clusters around a sample of its members, and each micro-cluster is
summarized by its size, mean and variance. Every point is then scored against these summaries. The result is
exact when each member has its own micro-cluster.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelhouse.operators.blocks import fold_blocks, to_matrix
from panelhouse.operators.kmeans import Clustering
from panelhouse.operators.points import Points, squared_distances

MICRO_CLUSTERS = 256

# Number of points whose distances to a cluster's summaries are held in memory at once.
_CHUNK_SIZE = 256


class _MicroClusterSummary(NamedTuple):
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def mean_silhouettes(
    points: Points,
    clusterings: Sequence[Clustering],
    n_micro_clusters: int = MICRO_CLUSTERS,
) -> list[float]:
    """Return the mean silhouette score of each clustering. All clusterings share three passes over the data."""
    totals = _sum_scores_by_cluster(
        points, [clustering.centroids for clustering in clusterings], n_micro_clusters
    )
    return [float(score_sums.sum() / sizes.sum()) for sizes, score_sums in totals]


def cluster_silhouettes(
    points: Points, centroids: np.ndarray, n_micro_clusters: int = MICRO_CLUSTERS
) -> list[tuple[int, int, float]]:
    """Return the index, size and mean silhouette score of each non-empty cluster."""
    return [
        (cluster, int(size), float(score_sums[cluster] / size))
        for sizes, score_sums in _sum_scores_by_cluster(
            points, [centroids], n_micro_clusters
        )
        for cluster, size in enumerate(sizes)
        if size
    ]


def _sum_scores_by_cluster(
    points: Points, models: Sequence[np.ndarray], n_micro_clusters: int
) -> list[np.ndarray]:
    """Return the cluster sizes and per-cluster score sums for each model."""
    offsets = np.cumsum([0, *map(len, models)])
    if not offsets[-1]:
        return []
    summaries = _summarize_micro_clusters(
        points, models, _sample_seeds(points, models, n_micro_clusters)
    )

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        block, totals = to_matrix(batch), []
        for centroids, start, end in zip(models, offsets, offsets[1:]):
            labels = squared_distances(block, centroids).argmin(axis=0)
            scores = _silhouette_scores(block, labels, summaries[start:end])
            totals.append(
                [
                    np.bincount(labels, weights, len(centroids))
                    for weights in (None, scores)
                ]
            )
        return np.hstack(totals)

    return np.split(
        fold_blocks(points.coordinates, score_batch, np.zeros((2, offsets[-1]))),
        offsets[1:-1],
        axis=1,
    )


def _membership_masks(
    block: np.ndarray, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return a boolean mask of member points for every cluster of every model."""
    labels_by_model = (
        squared_distances(block, centroids).argmin(axis=0) for centroids in models
    )
    return [
        labels == cluster
        for labels, centroids in zip(labels_by_model, models)
        for cluster in range(len(centroids))
    ]


def _sample_seeds(
    points: Points, models: Sequence[np.ndarray], n_micro_clusters: int
) -> list[np.ndarray]:
    """Select each cluster's members with the lowest id hashes as its micro-cluster seeds."""
    empty_samples = np.full(
        (sum(map(len, models)), n_micro_clusters, 1 + len(points.columns)), np.inf
    )

    def merge_samples(
        left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        return np.stack(
            [
                rows[np.argsort(rows[:, 0])[:n_micro_clusters]]
                for rows in map(np.vstack, zip(left, right))
            ]
        )

    def sample_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = to_matrix(batch)
        return merge_samples(
            empty_samples,
            [rows[is_member] for is_member in _membership_masks(rows[:, 1:], models)],
        )

    hashed_df = points.rows.select(
        F.xxhash64(points.id_column).cast("double").alias("_draw"), *points.columns
    )
    return [
        rows[np.isfinite(rows[:, 0]), 1:]
        for rows in fold_blocks(hashed_df, sample_batch, empty_samples, merge_samples)
    ]


def _summarize_micro_clusters(
    points: Points, models: Sequence[np.ndarray], seeds: Sequence[np.ndarray]
) -> list[_MicroClusterSummary]:
    """Assign each point to the nearest seed in its cluster and summarize the resulting micro-clusters.

    Moments are computed relative to the seeds for numerical stability.
    """
    zero_moments = np.zeros((len(seeds), max(map(len, seeds)), 2 + len(points.columns)))

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        block = to_matrix(batch)
        moments = zero_moments.copy()
        for sums, cluster_seeds, is_member in zip(
            moments, seeds, _membership_masks(block, models)
        ):
            for members in _split_into_chunks(block[is_member]):
                nearest = squared_distances(members, cluster_seeds).argmin(axis=0)
                offsets = members - cluster_seeds[nearest]
                np.add.at(
                    sums,
                    nearest,
                    np.column_stack(
                        [np.ones(len(members)), (offsets**2).sum(axis=1), offsets]
                    ),
                )
        return moments

    summaries = []
    for sums, cluster_seeds in zip(
        fold_blocks(points.coordinates, compute_moments, zero_moments), seeds
    ):
        non_empty = np.flatnonzero(sums[:, 0])
        sizes = sums[non_empty, 0]
        averages = sums[non_empty] / sums[non_empty, :1]
        variances = np.maximum(averages[:, 1] - (averages[:, 2:] ** 2).sum(axis=1), 0)
        summaries.append(
            _MicroClusterSummary(
                sizes, cluster_seeds[non_empty] + averages[:, 2:], variances
            )
        )
    return summaries


def _estimate_distance_sums(
    block: np.ndarray, summary: _MicroClusterSummary
) -> np.ndarray:
    """Estimate the sum of distances from each point to all members of a cluster.

    A micro-cluster's variance increases the mean distance, except along the direction from the point to the
    micro-cluster's mean, where deviations cancel out.
    """
    orthogonal_variances = summary.variances[:, None] * (1 - 1 / block.shape[1])
    sums = [
        summary.sizes
        @ np.sqrt(squared_distances(chunk, summary.means) + orthogonal_variances)
        for chunk in _split_into_chunks(block)
    ]
    return np.concatenate(sums)


def _split_into_chunks(block: np.ndarray) -> list[np.ndarray]:
    return [
        block[start : start + _CHUNK_SIZE]
        for start in range(0, len(block), _CHUNK_SIZE)
    ]


def _silhouette_scores(
    block: np.ndarray, labels: np.ndarray, summaries: Sequence[_MicroClusterSummary]
) -> np.ndarray:
    """Return each point's score: 0 if its cluster is a singleton, no other cluster exists, or both distances are 0."""
    distance_sums = np.column_stack(
        [_estimate_distance_sums(block, summary) for summary in summaries]
    )
    sizes = np.array([summary.sizes.sum() for summary in summaries])
    own_cluster_index = (np.arange(len(labels)), labels)
    intra_distances = distance_sums[own_cluster_index] / np.maximum(
        sizes[labels] - 1, 1
    )
    mean_distances = np.divide(
        distance_sums, sizes, out=np.full(distance_sums.shape, np.inf), where=sizes > 0
    )
    mean_distances[own_cluster_index] = np.inf
    inter_distances = mean_distances.min(axis=1)
    denominators = np.maximum(intra_distances, inter_distances)
    is_defined = (sizes[labels] > 1) & np.isfinite(inter_distances) & (denominators > 0)
    return np.divide(
        inter_distances - intra_distances,
        denominators,
        out=np.zeros(len(labels)),
        where=is_defined,
    )
