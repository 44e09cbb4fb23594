"""Histogram-based gradient-boosted trees for binary classification (Friedman 2001).

The trees are oblivious: all nodes at a level share the same split, so a tree is evaluated with a few vectorised
comparisons inside the task that parsed the page. Feature matrices have shape ``(n_features, n_examples)``.
"""

from dataclasses import dataclass

import numpy as np

from fillgauge.llm.arrays import sigmoid

_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class ObliviousTree:
    """A decision tree in which the splits ``features[i] > cuts[i]`` give the bits of an example's leaf index."""

    features: list[int]
    cuts: list[float]
    values: np.ndarray

    def leaves(self, examples: np.ndarray) -> np.ndarray:
        leaf_idx = np.zeros(examples.shape[1], np.uint16)
        for feature, cut in zip(self.features, self.cuts):
            leaf_idx += leaf_idx + (examples[feature] > cut)
        return leaf_idx


def predict_log_odds(trees: list[ObliviousTree], examples: np.ndarray) -> np.ndarray:
    return sum(
        (tree.values[tree.leaves(examples)] for tree in trees),
        np.zeros(examples.shape[1]),
    )


def _find_best_split(
    bins: np.ndarray, leaf_idx: np.ndarray, grad: np.ndarray, hess: np.ndarray
) -> tuple[int, int]:
    """Return the feature and the bin after which to split all leaves, maximising the second-order gain."""
    shape = len(bins), leaf_idx.max() + 1, _BINS
    histogram_idx = (
        (np.arange(len(bins))[:, None] * shape[1] + leaf_idx) * _BINS + bins
    ).ravel()
    g, h = (
        np.bincount(histogram_idx, np.tile(values, len(bins)), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (grad, hess)
    )
    gains = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
        h[..., -1:] - h + _L2_PENALTY
    )
    return divmod(int(gains.sum(axis=1)[:, :-1].argmax()), _BINS - 1)


def fit(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
    sample_size: int = 4_000,
) -> list[ObliviousTree]:
    """Minimise the logistic loss. Each tree's splits use about ``sample_size`` examples, sampled by gradient size."""
    cuts = np.array(
        [
            np.quantile(row, np.arange(_BINS - 1) / (_BINS - 1), method="lower")
            for row in examples
        ]
    )
    bins = np.array(
        [
            np.searchsorted(row_cuts, row).astype(np.uint8)
            for row_cuts, row in zip(cuts, examples)
        ]
    )
    rng = np.random.default_rng(0)
    scores = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        prob = sigmoid(scores)
        grad, hess = prob - labels, prob * (1 - prob)
        importance = np.abs(grad) + np.abs(grad).mean() / 4
        inclusion_prob = (sample_size * importance / importance.sum()).clip(max=1)
        sampled = np.flatnonzero(rng.random(len(labels)) < inclusion_prob)
        weighted_grad_hess = (
            grad[sampled] / inclusion_prob[sampled],
            hess[sampled] / inclusion_prob[sampled],
        )

        tree = ObliviousTree([], [], np.zeros(2**depth))
        sampled_bins = bins[:, sampled]
        leaf_idx = np.zeros(len(sampled), np.int64)
        for _ in range(depth):
            feature, split_bin = _find_best_split(
                sampled_bins, leaf_idx, *weighted_grad_hess
            )
            leaf_idx = 2 * leaf_idx + (sampled_bins[feature] > split_bin)
            tree.features.append(feature)
            tree.cuts.append(cuts[feature, split_bin])

        leaf_idx = tree.leaves(examples)
        tree.values[:] = (
            -learning_rate
            * np.bincount(leaf_idx, grad, 2**depth)
            / (np.bincount(leaf_idx, hess, 2**depth) + _L2_PENALTY)
        )
        scores += tree.values[leaf_idx]
        trees.append(tree)
    return trees
