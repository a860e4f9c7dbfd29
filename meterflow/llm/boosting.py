"""Gradient-boosted trees, trained on a bounded dataset and scored as a single SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """Decision node: rows with ``feature <= limit`` go to ``low``. Leaves are plain floats."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    """Grow a tree whose leaf values are Newton steps for the given loss gradients and Hessians."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_score = grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    for feature_idx in range(features.shape[1] if max_depth else 0):
        values, bin_ids = np.unique(features[:, feature_idx], return_inverse=True)
        left_grad, left_hess = (
            np.bincount(bin_ids, stat).cumsum()[:-1] for stat in (gradients, hessians)
        )
        scores = left_grad**2 / (left_hess + _L2_REGULARIZATION)
        scores += (grad_sum - left_grad) ** 2 / (
            hess_sum - left_hess + _L2_REGULARIZATION
        )
        if len(scores) and scores.max() > best_score:
            idx = scores.argmax()
            best_split = (feature_idx, float(values[idx : idx + 2].mean()))
            best_score = scores[idx]
    if best_split is None:
        return float(-grad_sum / (hess_sum + _L2_REGULARIZATION))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], gradients[mask], hessians[mask], max_depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = f"{_tree_to_sql(tree.low, features_col)}, {_tree_to_sql(tree.high, features_col)}"
    return f"if({features_col}[{tree.feature}] <= {tree.limit!r}D, {branches})"


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier that predicts ``sigmoid(scale * sum of tree outputs + shift)``."""

    trees: tuple[Split | float, ...]
    scale: float
    shift: float = 0.0

    def sums(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.sums(features) + self.shift)

    def sql(self, features_col: str) -> str:
        """Return a SQL expression for the probability, given an ``array<double>`` column name."""
        sum_expr = " + ".join(_tree_to_sql(tree, features_col) for tree in self.trees)
        return f"1 / (1 + exp({-self.scale!r}D * ({sum_expr}) + {-self.shift!r}D))"

    def calibrated(
        self, features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ):
        """Refit ``scale`` and ``shift`` on held-out data using Platt scaling with smoothed labels."""
        n_positive = sample_weights[labels].sum()
        n_negative = sample_weights[~labels].sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.stack([self.sums(features), np.ones(len(features))], axis=1)
        coefs = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(inputs @ coefs)
            hessian = inputs.T * (
                sample_weights * probs * (1 - probs)
            ) @ inputs + np.eye(2)
            coefs -= np.linalg.solve(
                hessian, inputs.T @ (sample_weights * (probs - targets))
            )
        return BoostedTrees(self.trees, *coefs.tolist())


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees to boolean ``labels`` with logistic loss; ``sample_weights`` are row counts."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        gradients = sample_weights * (probs - labels)
        hessians = sample_weights * probs * (1 - probs)
        trees.append(_grow_tree(features, gradients, hessians, max_depth))
        margins += learning_rate * _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees), learning_rate)
