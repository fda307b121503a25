"""Brute-force reference implementations of the iterative and quadratic algorithms, for small arrays."""

import numpy as np


def standardize(values: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = values if like is None else like
    has_variance = like.min(axis=0) < like.max(axis=0)
    return np.divide(
        values - like.mean(axis=0),
        like.std(axis=0),
        out=np.zeros(values.shape),
        where=has_variance,
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    squared_distances = np.array(
        [[sum((point - centroid) ** 2) for centroid in centroids] for point in points]
    )
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def fit_baseline_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from evenly spaced points. `points` must be sorted by ID."""
    sorted_points = points[np.argsort(points[:, 0], kind="stable")]
    centroids = sorted_points[[(2 * j + 1) * len(points) // (2 * k) for j in range(k)]]
    for _ in range(300):
        labels, _ = find_nearest_centroids(points, centroids)
        means = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else centroids[j]
                for j in range(k)
            ]
        )
        centroids, centroid_shift = means, ((means - centroids) ** 2).sum()
        if centroid_shift <= 1e-4:
            break
    return centroids


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == j] - points[labels == j].mean(axis=0)) ** 2).sum()
        for j in set(labels)
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distances = np.linalg.norm(points - point, axis=1)
        inter_cluster_distances = [
            distances[labels == j].mean() for j in np.unique(labels) if j != label
        ]
        if inter_cluster_distances and (labels == label).sum() > 1:
            a = distances[labels == label].sum() / ((labels == label).sum() - 1)
            b = min(inter_cluster_distances)
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, k: int, slack: float
) -> None:
    """Assert no empty clusters, at least 99% of points in their nearest cluster, and inertia <= `slack` * baseline."""
    assert set(labels) == set(range(k))
    means = np.array([points[labels == j].mean(axis=0) for j in range(k)])
    squared_distances = ((points - means[labels]) ** 2).sum(axis=1)
    assert (
        squared_distances <= find_nearest_centroids(points, means)[1] + 1e-12
    ).mean() >= 0.99
    baseline_labels, _ = find_nearest_centroids(
        points, fit_baseline_centroids(points, k)
    )
    assert inertia(points, labels) <= slack * inertia(points, baseline_labels) + 1e-9
