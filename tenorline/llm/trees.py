"""Gradient-boosted trees for binary classification, stored as flat arrays for vectorised scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_BINS = 48
_L2_PENALTY = 1.0
_ROWS_PER_BATCH = 4096


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """The nodes of a tree ensemble. A row moves to ``left``, or ``left + 1`` if its feature exceeds ``threshold``.

    A leaf points to itself and has an infinite threshold, so all rows can take ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of ``features``."""
        features = np.ascontiguousarray(features, np.float32)
        margins = np.full(len(features), self.bias)
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = features[start : start + _ROWS_PER_BATCH]
            row_starts = np.arange(len(batch))[:, None] * batch.shape[1]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                go_right = batch.take(
                    row_starts + self.feature.take(nodes)
                ) > self.threshold.take(nodes)
                nodes = self.left.take(nodes) + go_right
            margins[start : start + len(batch)] += self.value.take(nodes).sum(axis=1)
        return margins


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int] | None = None,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.25,
    min_leaf_weight: float = 0.5,
) -> Forest:
    """Fit histogram-based gradient-boosted trees with logistic loss. Training is deterministic.

    ``monotone_constraints`` has one entry per feature: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained. A split on a constrained feature also bounds all leaves below it, so the
    constraint holds for the whole forest. Empty or single-class input gives a constant score.
    """
    features = np.asarray(features, np.float32)
    n_features = features.shape[1]
    constraints = (
        np.zeros(n_features)
        if monotone_constraints is None
        else np.asarray(monotone_constraints)
    )
    bin_edges = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    flat_bins = bins + np.arange(n_features) * _MAX_BINS
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(features), bias)
    nodes: list[tuple[int, float, int, float]] = []
    roots = []

    def grow_subtree(
        node: int, samples: np.ndarray, remaining_depth: int, low: float, high: float
    ) -> None:
        split = None
        if remaining_depth:
            histograms = (
                np.bincount(
                    flat_bins[samples].ravel(),
                    np.repeat(weights[samples], n_features),
                    n_features * _MAX_BINS,
                )
                for weights in (gradients, hessians)
            )
            split = _find_best_split(
                *histograms, constraints, low, high, min_leaf_weight
            )
        if split is None:
            value = learning_rate * _leaf_value(
                gradients[samples].sum(), hessians[samples].sum(), low, high
            )
            nodes[node] = (0, np.inf, node, value)
            margins[samples] += value
            return
        feature, split_bin, mid = split
        left = len(nodes)
        nodes[node] = (feature, bin_edges[feature][split_bin], left, 0.0)
        nodes.extend([None, None])
        child_bounds = {
            0: [(low, high)] * 2,
            1: [(low, mid), (mid, high)],
            -1: [(mid, high), (low, mid)],
        }
        go_right = bins[samples, feature] > split_bin
        for child, mask, bounds in zip(
            (left, left + 1), (~go_right, go_right), child_bounds[constraints[feature]]
        ):
            grow_subtree(child, samples[mask], remaining_depth - 1, *bounds)

    for _ in range(trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        roots.append(len(nodes))
        nodes.append(None)
        grow_subtree(roots[-1], np.arange(len(features)), depth, -np.inf, np.inf)
    feature, threshold, left, value = (np.array(column) for column in zip(*nodes))
    return Forest(
        feature, threshold.astype(np.float32), left, value, np.array(roots), depth, bias
    )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, evenly subsampled to give at most ``_MAX_BINS`` bins."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    return midpoints[np.linspace(0, len(midpoints) - 1, _MAX_BINS - 1).astype(int)]


def _leaf_value(gradient, hessian, low: float, high: float):
    return np.clip(-gradient / (hessian + _L2_PENALTY), low, high)


def _find_best_split(
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
    min_weight: float,
) -> tuple[int, int, float] | None:
    """Return the feature, bin and midpoint of the child values for the best valid split, or None if none has gain."""

    def evaluate_leaf(
        gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        value = _leaf_value(gradient, hessian, low, high)
        return value, -value * (2 * gradient + (hessian + _L2_PENALTY) * value)

    gradient, hessian = (
        histogram.reshape(-1, _MAX_BINS).cumsum(axis=1)
        for histogram in (gradients, hessians)
    )
    total_gradient = gradient[:, -1:]
    total_hessian = hessian[:, -1:]
    left, left_gain = evaluate_leaf(gradient, hessian)
    right, right_gain = evaluate_leaf(
        total_gradient - gradient, total_hessian - hessian
    )
    valid = (np.minimum(hessian, total_hessian - hessian) >= min_weight) & (
        constraints[:, None] * (right - left) >= 0
    )
    gains = np.where(
        valid,
        left_gain + right_gain - evaluate_leaf(total_gradient, total_hessian)[1],
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (int(best[0]), int(best[1]), float(left[best] + right[best]) / 2)
        if gains[best] > 1e-6
        else None
    )
