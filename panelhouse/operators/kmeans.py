"""Euclidean k-means that trains multiple models in each pass over the data.

The `pyspark.ml` implementation supports neither custom initial centroids nor multiple starts, and its result
depends on partitioning. Here each task computes partial sums per model and cluster, and only those sums
are collected. Ten starts, or a whole sweep over k, share the passes of a single fit.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelhouse.operators.blocks import fold_blocks, to_matrix
from panelhouse.operators.numbering import add_row_numbers
from panelhouse.operators.points import Points, squared_distances
from panelhouse.operators.seeding import sample_by_squared_distance, draw_starts

MAX_ITERATIONS = 300
# Centroids have converged when the sum of their squared shifts is at most this value.
MOVEMENT_TOLERANCE = 1e-4
# `fit_best` stops when at most this fraction of the points would be reassigned to another cluster.
UNSETTLED_SHARE = 0.005


@dataclass(frozen=True)
class Clustering:
    """The result of assigning each point to the nearest of `centroids`."""

    centroids: np.ndarray
    sizes: np.ndarray
    # Mean of each cluster's points, or its centroid if the cluster is empty.
    means: np.ndarray
    # Sum of squared distances from each point to its cluster mean.
    inertia: float

    @property
    def k(self) -> int:
        return len(self.centroids)

    @property
    def is_at_rest(self) -> bool:
        """Whether the centroids have converged to the cluster means, within `MOVEMENT_TOLERANCE`."""
        return np.square(self.means - self.centroids).sum() <= MOVEMENT_TOLERANCE


def quantile_initial_centroids(
    points: Points, k_values: Iterable[int]
) -> dict[int, np.ndarray]:
    """For each k, return the median points of k equal-frequency bins along the first coordinate, breaking ties by id."""
    numbered, n = add_row_numbers(
        points.rows, [points.columns[0], points.id_column], "_position"
    )
    positions_by_k = {
        k: [(2 * j + 1) * n // (2 * k) for j in range(k) if n] for k in k_values
    }
    selected = numbered.filter(
        F.col("_position").isin(*set().union(*positions_by_k.values()))
    )
    coordinates = {
        row[0]: row[1:]
        for row in selected.select("_position", *points.columns).collect()
    }
    return {
        k: _to_matrix(points, [coordinates[position] for position in positions])
        for k, positions in positions_by_k.items()
    }


def fit_from_centroids(points: Points, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm from the given centroids until convergence. Empty clusters keep their centroid."""
    for _ in range(MAX_ITERATIONS if len(centroids) else 0):
        [(clustering, _)] = _run_lloyd_iteration(points, [centroids], [None])
        centroids = clustering.means
        if clustering.is_at_rest:
            break
    return centroids


def fit_best(
    points: Points, k_values: Sequence[int], n_starts: int, seed: int
) -> dict[int, Clustering]:
    """For each k, return the clustering with the lowest inertia among `n_starts` starts. No cluster is empty.

    One start comes from `quantile_initial_centroids` and the others are sampled by `seeding`. Each k is capped
    at the number of distinct points. The result is deterministic for the given points and seed.
    """
    if n_starts < 2:
        raise ValueError("At least two starts are needed: one fixed and one drawn.")
    random_starts_by_k = draw_starts(points, k_values, n_starts - 1, seed)
    fixed_start_by_k = quantile_initial_centroids(points, random_starts_by_k)
    random_starts = [
        start for starts in random_starts_by_k.values() for start in starts
    ]

    best: dict[int, Clustering] = {}
    for clustering in _iterate_until_converged(
        points, list(fixed_start_by_k.values()), random_starts, seed
    ):
        k = clustering.k
        # Compare with a tolerance so that floating-point summation order cannot decide between identical clusterings.
        if k not in best or clustering.inertia < best[k].inertia * (1 - 1e-9) - 1e-12:
            best[k] = clustering
    return best


def nearest_centroid(columns: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the nearest centroid as a struct of `squared_distance` and `cluster_no`. Ties go to the lowest number."""

    def build_candidate_sql(cluster_no: int, centroid: Sequence[float]) -> str:
        distance_sql = " + ".join(
            f"power(`{name}` - ({value!r}D), 2)"
            for name, value in zip(columns, centroid)
        )
        return f"named_struct('squared_distance', {distance_sql}, 'cluster_no', {cluster_no})"

    candidates = ", ".join(
        build_candidate_sql(*indexed_centroid)
        for indexed_centroid in enumerate(centroids.tolist())
    )
    return F.array_min(
        F.expr(f"array({candidates})").cast(
            "array<struct<squared_distance: double, cluster_no: int>>"
        )
    )


def _to_matrix(points: Points, rows: Sequence[Sequence[float]]) -> np.ndarray:
    return np.array(rows, dtype=float).reshape(-1, len(points.columns))


def _iterate_until_converged(
    points: Points,
    fixed_starts: Sequence[np.ndarray],
    random_starts: Sequence[np.ndarray],
    seed: int,
) -> list[Clustering]:
    """Iterate all starts together, each until almost no points are reassigned. No start is pruned early.

    A fixed start matches `fit_from_centroids` until it converges, so the best fit is never worse than that result.
    """
    active = dict(enumerate([*fixed_starts, *random_starts]))
    latest: dict[int, Clustering] = {}
    for _ in range(MAX_ITERATIONS):
        if not active:
            break
        previous_models = [
            latest[start_id].centroids if start_id in latest else None
            for start_id in active
        ]
        results = _run_lloyd_iteration(points, list(active.values()), previous_models)
        for start_id, (clustering, n_reassigned) in zip(list(active), results):
            previous = latest.get(start_id)
            is_random = start_id >= len(fixed_starts)
            is_stable = n_reassigned <= UNSETTLED_SHARE * clustering.sizes.sum()
            if previous and is_stable and (is_random or previous.is_at_rest):
                del active[start_id]
            elif clustering.sizes.all():
                latest[start_id], active[start_id] = clustering, clustering.means
            else:
                latest.pop(start_id, None)
                can_reseed = is_random or clustering.is_at_rest
                active[start_id] = (
                    _reseed_empty_clusters(points, clustering, seed)
                    if can_reseed
                    else clustering.means
                )
    return [latest[start_id] for start_id in sorted(latest)]


def _reseed_empty_clusters(
    points: Points, clustering: Clustering, seed: int
) -> np.ndarray:
    centroids = clustering.means[clustering.sizes > 0]
    while len(centroids) < clustering.k and len(
        sampled := sample_by_squared_distance(
            points, centroids, clustering.k - len(centroids), seed
        )
    ):
        centroids = np.vstack([centroids, sampled])
    return centroids


def _run_lloyd_iteration(
    points: Points,
    models: Sequence[np.ndarray],
    previous_models: Sequence[np.ndarray | None],
) -> list[tuple[Clustering, int]]:
    """Return each model's clustering and the number of points reassigned relative to its previous centroids."""

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = to_matrix(batch)
        return np.vstack(
            [_cluster_sums(block, *pair) for pair in zip(models, previous_models)]
        )

    end_offsets = np.cumsum([len(centroids) for centroids in models])
    stacked_sums = fold_blocks(
        points.coordinates,
        summarize_batch,
        np.zeros((end_offsets[-1], 3 + len(points.columns))),
    )
    results = []
    for centroids, sums in zip(models, np.split(stacked_sums, end_offsets[:-1])):
        sizes, reassigned, costs = sums[:, :3].T
        means = np.divide(
            sums[:, 3:], sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
        )
        inertia = max(
            costs.sum() - sizes @ np.square(means - centroids).sum(axis=1), 0.0
        )
        results.append(
            (
                Clustering(centroids, sizes.astype(int), means, float(inertia)),
                int(reassigned.sum()),
            )
        )
    return results


def _cluster_sums(
    block: np.ndarray, centroids: np.ndarray, previous_centroids: np.ndarray | None
) -> np.ndarray:
    """Return each cluster's point count, reassigned count, sum of squared distances and coordinate sums."""
    distances = squared_distances(block, centroids)
    labels = distances.argmin(axis=0)
    previous_labels = (
        labels
        if previous_centroids is None
        else squared_distances(block, previous_centroids).argmin(axis=0)
    )
    weights = (
        np.ones(len(block)),
        labels != previous_labels,
        distances.min(axis=0),
        *block.T,
    )
    return np.column_stack(
        [np.bincount(labels, weight, len(centroids)) for weight in weights]
    )
