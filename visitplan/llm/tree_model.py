"""A tree-structured conditional random field with exact inference by sum-product message passing.

Unary potentials are log-linear in the node features, and all parent-child edges share one pairwise
potential table. Trees are batched and processed level by level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from visitplan.llm.fitting import minimise

_FITTING_STEPS = 50


class Tree(NamedTuple):
    """Per-node arrays of parent index, depth (0 for the root) and features."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray


class TreeModel(NamedTuple):
    """Log potentials: ``weights`` by feature and state, ``coupling`` by parent and child state."""

    weights: np.ndarray
    coupling: np.ndarray


class Forest:
    """A batch of trees concatenated into flat arrays, with nodes grouped by depth."""

    def __init__(self, trees: Sequence[Tree]):
        self.starts = np.cumsum([0, *(len(tree.parents) for tree in trees)])
        self.parents = np.concatenate(
            [t.parents + offset for t, offset in zip(trees, self.starts)]
        )
        self.features = np.concatenate([tree.features for tree in trees]).astype(float)
        depths = np.concatenate([tree.depths for tree in trees])
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.bincount(depths).cumsum()[:-1]
        )
        self.children = depth_order[len(self.roots) :]


def infer_marginals(model: TreeModel, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's state marginals and the expected edge count for each pair of states."""
    pairwise = np.exp(model.coupling)
    log_beliefs = forest.features @ model.weights
    beliefs = np.empty_like(log_beliefs)
    messages = np.empty_like(log_beliefs)
    for level in reversed(forest.levels):
        beliefs[level] = _softmax(log_beliefs[level])
        messages[level] = beliefs[level] @ pairwise.T
        np.add.at(log_beliefs, forest.parents[level], np.log(messages[level]))

    marginals = np.empty_like(log_beliefs)
    edge_counts = np.zeros_like(pairwise)
    marginals[forest.roots] = _softmax(log_beliefs[forest.roots])
    for level in forest.levels:
        # Cavity distribution: the parent's marginal with this child's message divided out.
        cavity = marginals[forest.parents[level]] / messages[level]
        marginals[level] = beliefs[level] * (cavity @ pairwise)
        edge_counts += pairwise * (cavity.T @ beliefs[level])
    return marginals, edge_counts


def fit(
    prior: TreeModel, forest: Forest, states: np.ndarray, prior_precision: float
) -> TreeModel:
    """Fit the MAP model for the labelled ``states`` under a Gaussian prior centred on ``prior``.

    ``prior_precision`` is the Gaussian's inverse variance, i.e. the L2 regularisation strength.
    """
    one_hot = np.eye(len(prior.coupling))[states]
    observed_edges = (
        one_hot[forest.parents[forest.children]].T @ one_hot[forest.children]
    )
    prior_params = np.vstack(prior)

    def to_model(params: np.ndarray) -> TreeModel:
        return TreeModel(*np.split(params, [len(prior.weights)]))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected_edges = infer_marginals(to_model(params), forest)
        nll_gradient = np.vstack(
            [forest.features.T @ (marginals - one_hot), expected_edges - observed_edges]
        )
        return nll_gradient + prior_precision * (params - prior_params)

    return to_model(minimise(compute_gradient, prior_params, _FITTING_STEPS))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
