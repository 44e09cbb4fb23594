"""Cumulative-link ordinal regression (McCullagh 1980): P(grade > k) = sigmoid(x . weights - thresholds[k])."""

from dataclasses import dataclass

import numpy as np

from fillgauge.llm.arrays import sigmoid


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format, with ``values`` at ``(rows, columns)``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with one shared ``weights`` vector and ascending ``thresholds`` between the sorted ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row of ``features``."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(
            sigmoid(cutpoints - features.times(self.weights)[:, None]), axis=1
        )


def fit(
    features: SparseRows, grades: np.ndarray, l2_penalty: float = 0.03, steps: int = 400
) -> OrdinalModel:
    """Maximise the log-likelihood minus ``l2_penalty / 2`` times the sum of squared weights, using full-batch Adam.

    Thresholds are parameterised as the first threshold and the logs of successive gaps, which keeps them ordered.
    """
    levels, rank = np.unique(grades, return_inverse=True)
    n_features = features.shape[1]
    if len(levels) < 2:
        return OrdinalModel(
            np.zeros(n_features),
            np.zeros(0),
            levels if len(levels) else np.zeros(1, grades.dtype),
        )

    def unpack(parameters: np.ndarray) -> OrdinalModel:
        gaps = np.concatenate(
            [
                parameters[n_features : n_features + 1],
                np.exp(parameters[n_features + 1 :]),
            ]
        )
        return OrdinalModel(parameters[:n_features], np.cumsum(gaps), levels)

    def compute_gradient(model: OrdinalModel) -> np.ndarray:
        cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        latent = features.times(model.weights)
        p_below = sigmoid(cutpoints[rank] - latent)
        p_above = sigmoid(latent - cutpoints[rank + 1])
        gap_term = (1 / np.expm1(np.diff(cutpoints)))[rank]
        threshold_grad = (
            np.bincount(rank, p_below + gap_term)[1:]
            - np.bincount(rank, p_above + gap_term)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], np.diff(model.thresholds)]
        )
        return np.concatenate(
            [
                features.transposed().times(p_above - p_below)
                + l2_penalty * model.weights,
                gap_grad,
            ]
        )

    parameters, first_moment, second_moment = np.zeros(
        (3, n_features + len(levels) - 1)
    )
    for step in range(1, steps + 1):
        grad = compute_gradient(unpack(parameters))
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters = parameters - 0.2 * (1 - step / (steps + 1)) * direction
    return unpack(parameters)
