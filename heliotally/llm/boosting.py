"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row moves to ``left[node] + 1`` if its feature value exceeds the threshold, and to
    ``left[node]`` otherwise. A leaf points to itself with an infinite threshold, so prediction can
    be vectorised as ``depth`` steps over all rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    # Minimum sum of Hessians (second derivatives of the loss) required in a leaf.
    min_leaf_weight: float = 0.5


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest by minimising logistic loss with histogram-based Newton boosting.

    ``monotone_constraints`` has one entry per feature: 1 makes the probability non-decreasing in
    that feature, -1 non-increasing, and 0 unconstrained. With no training rows it is always 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(monotone_constraints), config)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(config.trees):
        predicted = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(predicted - labels, predicted * (1 - predicted))
    return Forest(
        bias, config.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent quantiles."""
    quantiles = np.unique(np.sort(values)[:: max(-(-len(values) // num_bins), 1)])
    return (quantiles[1:] + quantiles[:-1]) / 2


class _TreeBuilder:
    """Builds trees and appends them to ``nodes``, a list of (feature, threshold, left, value)."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, config: BoostingConfig
    ) -> None:
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._directions = constraints
        self._boosting = config
        self._edges = [_bin_edges(column, config.bins) for column in features.T]
        self._bins = np.stack(
            list(map(np.searchsorted, self._edges, features.T)), axis=1
        )

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its output for each training row."""
        outputs = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            grad_hess = gradients[rows], hessians[rows]
            split = depth < self._boosting.depth and self._best_split(
                rows, *grad_hess, bounds
            )
            if not split:
                value, _ = self._leaf(grad_hess[0].sum(), grad_hess[1].sum(), bounds)
                outputs[rows] = leaf_output = self._boosting.learning_rate * value
                self.nodes[node] = (0, np.inf, node, leaf_output)
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            self.nodes[node] = (feature, self._edges[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            # Enforce monotonicity by bounding both subtrees of a constrained split at the midpoint.
            below = (bounds[0], midpoint)
            above = (midpoint, bounds[1])
            child_bounds = {1: (below, above), -1: (above, below), 0: (bounds, bounds)}
            left_bounds, right_bounds = child_bounds[self._directions[feature]]
            goes_right = self._bins[rows, feature] > split_bin
            stack.append((left, rows[~goes_right], depth + 1, left_bounds))
            stack.append((left + 1, rows[goes_right], depth + 1, right_bounds))
        return outputs

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        hessian = hessian + self._boosting.l2
        value = np.clip(-gradient / hessian, *bounds)
        return value, -(gradient * value + hessian * value**2 / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best (feature, last left bin, midpoint of child values), or None if no gain."""
        shape = len(self._edges), self._boosting.bins
        flat_bins = (self._bins[rows] + np.arange(shape[0]) * shape[1]).ravel()
        cum_grad, cum_hess = (
            np.bincount(flat_bins, np.repeat(values, shape[0]), np.prod(shape))
            .reshape(shape)
            .cumsum(1)
            for values in (gradients, hessians)
        )
        right_hess = cum_hess[:, -1:] - cum_hess
        left_value, left_gain = self._leaf(cum_grad, cum_hess, bounds)
        right_value, right_gain = self._leaf(
            cum_grad[:, -1:] - cum_grad, right_hess, bounds
        )
        gain = left_gain + right_gain - left_gain[:, -1:]
        gain[np.minimum(cum_hess, right_hess) < self._boosting.min_leaf_weight] = 0
        gain[(right_value - left_value) * self._directions[:, None] < 0] = 0
        best = np.unravel_index(gain.argmax(), shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-9
            else None
        )
