"""K-means initialization by oversampling (k-means||, Bahmani et al., 2012), with a pass count independent of k.

Each round samples many candidates, weighted by squared distance from the existing ones. A final pass weights each
candidate by the number of points nearest to it. Initial centroids are then fitted to this small weighted sample
without rescanning the data.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelhouse.operators.blocks import fold_blocks, to_matrix
from panelhouse.operators.points import (
    SQUARED_DISTANCE_TOLERANCE,
    Points,
    squared_distances,
)

# The first round samples uniformly; later rounds weight by squared distance.
N_ROUNDS = 3
# Points sampled per round for each centroid of each initialization.
OVERSAMPLING = 2
MAX_SUMMARY_ITERATIONS = 100

# Limits the size of the distance matrix that a task holds in memory.
_CANDIDATES_PER_STEP = 16


def draw_starts(
    points: Points, k_values: Iterable[int], n_starts: int, seed: int
) -> dict[int, list[np.ndarray]]:
    """Return `n_starts` sets of k distinct initial centroids for each k, capping k at the number of distinct points.

    The result depends only on the points and the seed, not on row order or partitioning.
    """
    k_values, candidates, n_rounds = (
        set(k_values),
        np.empty((0, len(points.columns))),
        0,
    )
    while n_rounds < N_ROUNDS or len(candidates) < max(k_values):
        sampled = sample_by_squared_distance(
            points, candidates, OVERSAMPLING * max(k_values) * n_starts, seed
        )
        if not len(sampled):
            break
        candidates, n_rounds = np.vstack([candidates, sampled]), n_rounds + 1
    if not len(candidates):
        return {}

    def count_nearest(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            _nearest(to_matrix(batch), candidates)[0], minlength=len(candidates)
        )

    weights = fold_blocks(points.coordinates, count_nearest, np.zeros(len(candidates)))
    return {
        k: [
            _fit_weighted_kmeans(
                candidates, weights, k, np.random.default_rng([seed % 2**64, k, n])
            )
            for n in range(n_starts)
        ]
        for k in sorted({min(k, len(candidates)) for k in k_values})
    }


def sample_by_squared_distance(
    points: Points, candidates: np.ndarray, n_points: int, seed: int
) -> np.ndarray:
    """Sample up to `n_points` new, distinct points in one pass, weighted by squared distance from `candidates`.

    Uses weighted reservoir sampling with exponential keys, so each task emits only its points with the smallest keys.
    Returns at least one point unless no new points remain.
    """
    id_hash = F.xxhash64(points.id_column, F.lit(seed), F.lit(len(candidates)))
    hashed_df = points.rows.select(*points.columns, id_hash.alias("_hash"))
    empty_reservoir = np.full((n_points, 1 + len(points.columns)), np.inf)

    def merge_reservoirs(*reservoirs: np.ndarray) -> np.ndarray:
        """Keep the `n_points` distinct points with the smallest keys. Each row is a key followed by coordinates."""
        entries = np.vstack(reservoirs)
        entries = entries[np.argsort(entries[:, 0])]
        _, first_indices = np.unique(entries[:, 1:], axis=0, return_index=True)
        return np.vstack([entries[np.sort(first_indices)], empty_reservoir])[:n_points]

    def sample_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = to_matrix(batch.drop_columns(["_hash"]))
        hashes = batch["_hash"].to_numpy().view(np.uint64)
        weights = (
            _nearest(block, candidates)[1] if len(candidates) else np.ones(len(block))
        )
        exp_variates = -np.log(((hashes >> 12) + 0.5) / 2**52)
        keys = np.divide(
            exp_variates,
            weights,
            out=np.full(len(block), np.inf),
            where=weights > SQUARED_DISTANCE_TOLERANCE,
        )
        return merge_reservoirs(np.column_stack([keys, block]))

    reservoir = fold_blocks(hashed_df, sample_batch, empty_reservoir, merge_reservoirs)
    sampled = reservoir[np.isfinite(reservoir[:, 0]), 1:]
    is_duplicate = np.tril(
        squared_distances(sampled, sampled) <= SQUARED_DISTANCE_TOLERANCE, -1
    ).any(axis=1)
    return sampled[~is_duplicate]


def _nearest(
    block: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each point's nearest candidate. Ties go to the lowest index."""
    indices = np.zeros(len(block), np.intp)
    min_distances = np.full(len(block), np.inf)
    for start in range(0, len(candidates), _CANDIDATES_PER_STEP):
        distances = squared_distances(
            block, candidates[start : start + _CANDIDATES_PER_STEP]
        )
        closer = np.flatnonzero(distances.min(axis=0) < min_distances)
        indices[closer], min_distances[closer] = start + distances[:, closer].argmin(
            axis=0
        ), distances[:, closer].min(axis=0)
    return indices, min_distances


def _fit_weighted_kmeans(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ (Arthur and Vassilvitskii), then Lloyd's algorithm, stopping before a cluster empties."""
    centroid_indices, costs = [], weights
    for _ in range(k):
        centroid_indices.append(rng.choice(len(candidates), p=costs / costs.sum()))
        costs = weights * _nearest(candidates, candidates[centroid_indices])[1]
    centroids = candidates[centroid_indices]
    labels, _ = _nearest(candidates, centroids)
    for _ in range(MAX_SUMMARY_ITERATIONS):
        sums = np.column_stack(
            [np.bincount(labels, weights * feature) for feature in candidates.T]
        )
        means = sums / np.bincount(labels, weights)[:, None]
        previous_labels, (labels, _) = labels, _nearest(candidates, means)
        if len(np.unique(labels)) < k:
            break
        centroids = means
        if np.array_equal(labels, previous_labels):
            break
    return centroids
