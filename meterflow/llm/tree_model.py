"""A conditional random field over DOM trees, with exact inference by sum-product message passing.

Each node's state is ``FRAME`` (an ancestor of the article), ``CONTENT`` or ``BOILERPLATE``. Unary
potentials come from the node's features, and pairwise parent-child potentials depend on the
child's role. Nodes are therefore classified in context: a short paragraph inside the article is
kept, while a long comment outside it is dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from meterflow.llm.dom import ROLES, DomForest
from meterflow.llm.dom_features import compute_node_features

FRAME, CONTENT, BOILERPLATE = STATES = range(3)

_RIDGE = 1e-4


def sum_product(
    forest: DomForest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute node marginals and (parent, child) edge marginals from log potentials."""
    inside = unary.astype(float)
    conditionals = np.zeros(pairwise.shape)
    for nodes in reversed(forest.levels):
        scores = pairwise[nodes] + inside[nodes, None, :]
        max_scores = scores.max(axis=2, keepdims=True)
        weights = np.exp(scores - max_scores)
        totals = weights.sum(axis=2, keepdims=True)
        conditionals[nodes] = weights / totals
        np.add.at(inside, forest.parent[nodes], (max_scores + np.log(totals))[:, :, 0])

    node_probs = np.zeros(inside.shape)
    edge_probs = np.zeros(pairwise.shape)
    root_scores = inside[forest.roots]
    node_probs[forest.roots] = np.exp(
        root_scores - np.logaddexp.reduce(root_scores, axis=1, keepdims=True)
    )
    for nodes in forest.levels:
        edge_probs[nodes] = (
            node_probs[forest.parent[nodes], :, None] * conditionals[nodes]
        )
        node_probs[nodes] = edge_probs[nodes].sum(axis=1)
    return node_probs, edge_probs


@dataclass(frozen=True)
class TreeModel:
    node_weights: np.ndarray
    pair_weights: np.ndarray

    def marginals(
        self, forest: DomForest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return sum_product(
            forest, features @ self.node_weights, self.pair_weights[forest.role]
        )

    def content_chances(self, forest: DomForest) -> np.ndarray:
        return self.marginals(forest, compute_node_features(forest))[0][:, CONTENT]


def derive_node_states(forest: DomForest, is_content: np.ndarray) -> np.ndarray:
    """Derive each node's state from the labelled content blocks.

    The article is the lowest element containing every content block. Its ancestors are ``FRAME``.
    """
    n_content = forest.below(is_content)
    contains_all = (n_content > 0) & (n_content == n_content[forest.roots][forest.page])
    contains_all &= ~forest.has_role("text", "paragraph", "headline", "heading")
    is_frame = forest.below(contains_all) > 1
    return np.where(is_frame, FRAME, np.where(n_content > 0, CONTENT, BOILERPLATE))


def fit_tree_model(
    batches: Sequence[tuple[DomForest, np.ndarray]],
    steps: int = 600,
    learning_rate: float = 0.15,
) -> TreeModel:
    """Maximise the likelihood of each forest's node states with Adam, one forest per step."""
    features = [compute_node_features(forest) for forest, _ in batches]
    n_states = len(STATES)
    one_hot = np.eye(len(STATES))
    weights = [
        np.zeros((features[0].shape[1], n_states)),
        np.zeros((len(ROLES), n_states, n_states)),
    ]
    first_moments = [0 * param for param in weights]
    second_moments = [0 * param for param in weights]
    for step in range(steps):
        (forest, states), inputs = (
            batches[step % len(batches)],
            features[step % len(batches)],
        )
        node_probs, edge_probs = TreeModel(*weights).marginals(forest, inputs)
        observed = one_hot[states[forest.parent], :, None] * one_hot[states, None, :]
        observed[forest.roots] = 0
        role_mask = np.eye(len(ROLES))[forest.role].T
        grads = [
            inputs.T @ (one_hot[states] - node_probs),
            np.tensordot(role_mask, observed - edge_probs, 1),
        ]
        for param, m, v, grad in zip(weights, first_moments, second_moments, grads):
            grad = grad / len(forest.roots) - _RIDGE * param
            m += 0.1 * (grad - m)
            v += 0.05 * (grad**2 - v)
            param += learning_rate * (1 - step / steps) * m / (np.sqrt(v) + 1e-8)
    return TreeModel(*weights)
