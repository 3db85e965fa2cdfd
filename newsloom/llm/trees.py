"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Training hyperparameters. ``min_hessian`` is the minimum hessian sum required in a leaf."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 256
    l2: float = 1.0
    min_hessian: float = 1.0


@dataclass(frozen=True)
class FlatForest:
    """All nodes of all trees in parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    values: np.ndarray
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability. Traversal is vectorized over rows and trees, level by level."""
        nodes = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                <= self.thresholds[nodes]
            )
            nodes = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
        return _sigmoid(self.values[nodes].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_feature(column: np.ndarray, n_bins: int) -> np.ndarray:
    edges = (
        np.unique(np.quantile(column, np.arange(1, n_bins) / n_bins))
        if len(column)
        else []
    )
    return np.searchsorted(edges, column)


class _TreeBuilder:
    """Grows trees on binned rows, appending each node as (feature, threshold, left, right, value)."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int],
        settings: TreeSettings,
    ):
        self.rows = rows
        self.labels = labels
        self.settings = settings
        self.directions = np.array(constraints)[:, None]
        bins = np.column_stack(
            [_bin_feature(column, settings.n_bins) for column in rows.T]
        )
        self.cells = bins + settings.n_bins * np.arange(len(constraints))
        self.margins = np.zeros(len(rows))
        self.nodes: list[tuple] = []

    def add_tree(self) -> int:
        probabilities = _sigmoid(self.margins)
        derivatives = np.stack(
            (probabilities - self.labels, probabilities * (1 - probabilities))
        )
        return self._grow(
            np.arange(len(self.rows)), derivatives, self.settings.depth, -np.inf, np.inf
        )

    def _best_step(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step for gradient and hessian sums, clipped to the bounds, and its loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self.settings.l2
        step = np.clip(-gradient / hessian, low, high)
        return step, -step * (gradient + hessian * step / 2)

    def _grow(
        self,
        row_ids: np.ndarray,
        derivatives: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        settings = self.settings
        node = len(self.nodes)
        node_derivatives = derivatives[:, row_ids]
        step, gain = self._best_step(node_derivatives.sum(axis=1), low, high)
        self.nodes.append((0, 0.0, node, node, settings.learning_rate * step))
        split = (
            self._best_split(row_ids, node_derivatives, gain, low, high)
            if depth
            else None
        )
        if split is None:
            self.margins[row_ids] += settings.learning_rate * step
            return node

        # For a constrained split, bound both subtrees at the midpoint of their steps to keep leaf values monotonic.
        split_bin, midpoint = split
        feature = split_bin // settings.n_bins
        constraint = self.directions[feature, 0]
        child_bounds = (
            [(low, midpoint), (midpoint, high)][::constraint]
            if constraint
            else [(low, high)] * 2
        )
        goes_left = self.cells[row_ids, feature] <= split_bin
        left = row_ids[goes_left]
        right = row_ids[~goes_left]
        threshold = (
            self.rows[left, feature].max() + self.rows[right, feature].min()
        ) / 2
        children = [
            self._grow(ids, derivatives, depth - 1, *bounds)
            for ids, bounds in zip((left, right), child_bounds)
        ]
        self.nodes[node] = (feature, threshold, *children, 0.0)
        return node

    def _best_split(
        self,
        row_ids: np.ndarray,
        derivatives: np.ndarray,
        parent_gain: float,
        low: float,
        high: float,
    ) -> tuple[int, float] | None:
        """Return the flat index of the last left bin and the mean child step, or None if no valid split has a gain."""
        n_features = len(self.directions)
        n_bins = self.settings.n_bins
        bins = self.cells[row_ids].ravel()
        histograms = [
            np.bincount(bins, np.repeat(values, n_features), n_features * n_bins)
            for values in derivatives
        ]
        left = np.reshape(histograms, (2, n_features, n_bins)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_step, left_gain), (right_step, right_gain) = (
            self._best_step(s, low, high) for s in (left, right)
        )
        is_valid = np.minimum(left[1], right[1]) > self.settings.min_hessian
        is_valid &= self.directions * (right_step - left_step) >= 0
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best = int(gains.argmax())
        return (
            (best, (left_step.flat[best] + right_step.flat[best]) / 2)
            if gains.flat[best] > 1e-6
            else None
        )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: TreeSettings = TreeSettings(),
) -> FlatForest:
    """Fit gradient-boosted trees with logistic loss.

    ``constraints`` has one monotonic constraint per feature: 1 makes the probability non-decreasing in that feature,
    -1 non-increasing, and 0 leaves it unconstrained. With no training rows, every predicted probability is 0.5.
    """
    builder = _TreeBuilder(rows, labels, constraints, settings)
    roots = [builder.add_tree() for _ in range(settings.n_trees)]
    return FlatForest(
        np.array(roots), *map(np.array, zip(*builder.nodes)), settings.depth
    )
