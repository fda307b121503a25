"""Linear support vector machines (SVMs) and one-versus-one multiclass classification."""

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np

_MAX_NEWTON_STEPS = 30
_MAX_SOLVER_STEPS = 30
_TOLERANCE = 1e-3


class OneVersusOne(NamedTuple):
    """A multiclass model with one binary SVM per pair of classes. A positive margin is a vote for the first class."""

    classes: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the most votes and its minimum pairwise margin, which also breaks ties."""
        n_classes, (positive_ids, negative_ids) = len(self.classes), self.pairs.T
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, positive_ids, negative_ids] = features @ self.weights.T
        margins[:, negative_ids, positive_ids] = -margins[:, positive_ids, negative_ids]
        min_margins = margins.min(axis=2)
        predicted_ids = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 2).argmax(
            axis=1
        )
        return (
            self.classes[predicted_ids],
            min_margins[np.arange(len(features)), predicted_ids],
        )


def fit_one_versus_one(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> OneVersusOne:
    """Fit a binary SVM on the rows of each pair of classes. No SVM is fitted if there is only one class."""
    classes, class_ids = np.unique(labels, return_inverse=True)
    pairs = np.array(list(combinations(range(len(classes)), 2)), np.int64).reshape(
        -1, 2
    )
    weights = np.zeros((len(pairs), features.shape[1]))
    for pair_index, (positive_id, negative_id) in enumerate(pairs):
        in_pair = (class_ids == positive_id) | (class_ids == negative_id)
        weights[pair_index] = fit_svm(
            features[in_pair], class_ids[in_pair] == positive_id, cost
        )
    return OneVersusOne(classes, pairs, weights)


def fit_svm(features: np.ndarray, is_positive: np.ndarray, cost: float) -> np.ndarray:
    """Minimise |w|²/2 plus `cost` times the mean squared hinge loss of each class, using Newton's method.

    Both classes are weighted equally, regardless of their row counts. There is no intercept, so a row that shares no
    features with the training data lies on the decision boundary.
    """
    signs = np.where(is_positive, 1, -1).astype(features.dtype)
    sample_weights = (
        cost / np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    ).astype(features.dtype)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + sample_weights @ np.maximum(1 - signs * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(_MAX_NEWTON_STEPS):
        slack = np.maximum(1 - signs * (features @ weights), 0)
        curvature = 2 * sample_weights * (slack > 0)
        neg_gradient = (curvature * signs * slack) @ features - weights
        step = _solve_conjugate_gradient(
            lambda vector: vector + (curvature * (features @ vector)) @ features,
            neg_gradient,
        )
        current_loss = objective(weights)
        if step @ neg_gradient <= _TOLERANCE * current_loss:
            break
        while objective(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
