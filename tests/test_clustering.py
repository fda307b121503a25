"""Test k-means and silhouette scores against brute-force reference implementations."""

from unittest.mock import Mock

import numpy as np
import pytest

from panelhouse.operators import blocks, kmeans, seeding, silhouette
from panelhouse.operators.points import Points
from panelhouse.scratch import checkpoint
from tests import brute_force


@pytest.fixture
def points(frame):
    def build_points(matrix, n_partitions=2):
        matrix = np.asarray(matrix, dtype=float).reshape(len(matrix), -1)
        columns = [f"x{axis}" for axis in range(matrix.shape[1])]
        schema = ", ".join(["id bigint", *(f"{name} double" for name in columns)])
        df = frame(
            schema, [(row_id, *row) for row_id, row in enumerate(matrix.tolist())]
        )
        return Points(checkpoint(df.repartition(n_partitions)), "id", columns)

    return build_points


def make_blobs(sizes, spread, seed=0):
    rng = np.random.default_rng(seed)
    return np.vstack(
        [rng.normal(rng.uniform(-10, 10, 3), spread, (size, 3)) for size in sizes]
    )


def test_fit_from_quantile_init_matches_lloyds_algorithm(points, as_if_large):
    matrix = np.vstack([make_blobs([40, 30, 20], spread=3.0), [[500.0, 0.0, 0.0]]])
    dataset = points(matrix)
    centroids = kmeans.fit_from_centroids(
        dataset, kmeans.quantile_initial_centroids(dataset, [4])[4]
    )
    np.testing.assert_allclose(centroids, brute_force.fit_baseline_centroids(matrix, 4))


def test_ties_go_to_lowest_cluster_and_empty_cluster_keeps_its_centroid(points):
    dataset = points([1, 1, 1, 1, 1, 9])
    centroids = kmeans.fit_from_centroids(
        dataset, kmeans.quantile_initial_centroids(dataset, [3])[3]
    )
    assert centroids.tolist() == [[1], [1], [9]]
    labels_df = dataset.rows.orderBy("id").select(
        kmeans.nearest_centroid(dataset.columns, centroids)["cluster_no"]
    )
    assert [cluster for (cluster,) in labels_df.collect()] == [0, 0, 0, 0, 0, 2]


def test_inertia_and_silhouette_of_two_well_separated_clusters(points):
    dataset = points([0, 1, 2, 8, 9, 12])
    fit = kmeans.fit_best(dataset, [2], n_starts=3, seed=1)[2]
    assert fit.inertia == pytest.approx(10.666667)
    assert silhouette.mean_silhouettes(dataset, [fit]) == pytest.approx(
        [0.768078], abs=1e-6
    )


def test_fit_best_finds_small_clusters_regardless_of_partitioning(points, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_COLLECTED_ARRAYS", 2)
    sizes = [300, 50, 8, 3, 1]
    matrix = make_blobs(sizes, spread=0.1)
    first, second = (
        kmeans.fit_best(points(matrix, n), [5], n_starts=10, seed=42)[5] for n in (1, 5)
    )
    assert sorted(first.sizes) == sorted(sizes)
    np.testing.assert_allclose(first.centroids, second.centroids)


def test_fit_best_does_not_discard_init_that_plateaus_early(points, monkeypatch):
    """The random init's inertia falls through 238.8, 237.3, 123.3 and 55.4; the quantile init converges at 68.7."""
    monkeypatch.setattr(
        kmeans, "draw_starts", lambda *_: {3: [np.array([[20.0], [21.0], [35.0]])]}
    )
    fit = kmeans.fit_best(
        points([20, 21, 23, 35, 45, 50, 51, 55]), [3], n_starts=2, seed=0
    )[3]
    assert fit.sizes.tolist() == [3, 1, 4]


@pytest.mark.parametrize("k", [3, 25])
def test_seeding_takes_four_passes_for_any_k_and_covers_every_cluster(
    points, monkeypatch, k
):
    monkeypatch.setattr(
        seeding, "fold_blocks", fold_spy := Mock(wraps=blocks.fold_blocks)
    )
    matrix = make_blobs([2000, *[5] * (k - 1)], spread=0.001)
    centres = matrix[[0, *range(2000, len(matrix), 5)]]
    starts = seeding.draw_starts(points(matrix), [k], n_starts=2, seed=1)[k]
    assert fold_spy.call_count == 4 and len(starts) == 2
    assert all(
        sorted(brute_force.find_nearest_centroids(start, centres)[0]) == list(range(k))
        for start in starts
    )


def test_sampling_is_weighted_by_squared_distance_and_returns_no_duplicates(points):
    angles = np.linspace(0, 6, 4000)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    dataset = points(
        np.vstack([circle, 2 * circle, 0 * circle, np.full((4000, 2), 9.0)])
    )
    radii = np.hypot(
        *seeding.sample_by_squared_distance(dataset, np.zeros((1, 2)), 501, seed=0).T
    ).round()
    n_at_centroid, n_near, n_far, n_repeated = (
        (radii == radius).sum() for radius in (0, 1, 2, 13)
    )
    assert (n_at_centroid, n_repeated) == (0, 1) and (n_near, n_far) == pytest.approx(
        (100, 400), abs=30
    )


def test_k_is_capped_at_distinct_point_count_and_no_cluster_is_empty(points):
    fits = kmeans.fit_best(
        points([0.1] * 50 + [0.7] * 3 + [5.0]), [2, 3, 4, 9], n_starts=2, seed=0
    )
    assert {k: sorted(fit.sizes) for k, fit in fits.items()} == {
        2: [1, 53],
        3: [1, 3, 50],
    }


def test_silhouettes_handle_singletons_duplicates_and_single_cluster(points):
    dataset = points([0, 0, 0, 10])
    assert silhouette.cluster_silhouettes(
        dataset, np.array([[0.0], [99.0], [10.0]])
    ) == [(0, 3, 1.0), (2, 1, 0.0)]
    assert silhouette.cluster_silhouettes(dataset, np.array([[0.0]])) == [(0, 4, 0.0)]


def test_silhouettes_approximate_exact_scores_when_points_exceed_micro_clusters(points):
    matrix = make_blobs([7000, 2500, 30], spread=3.0)
    dataset = points(matrix, 4)
    fit = kmeans.fit_best(dataset, [3], n_starts=2, seed=0)[3]
    labels, _ = brute_force.find_nearest_centroids(matrix, fit.centroids)
    scores = brute_force.silhouette_scores(matrix, labels)
    assert silhouette.mean_silhouettes(dataset, [fit]) == pytest.approx(
        [scores.mean()], abs=0.01
    )
    for cluster, size, estimate in silhouette.cluster_silhouettes(
        dataset, fit.centroids
    ):
        assert size == (labels == cluster).sum()
        assert estimate == pytest.approx(scores[labels == cluster].mean(), abs=0.015)
