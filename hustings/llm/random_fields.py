"""Tree-structured conditional random fields with batched, exact sum-product inference.

A linear chain is the special case in which each node's parent is the previous node. The upward
and downward passes are then the backward and forward passes of the forward-backward algorithm.
"""

from dataclasses import dataclass

import numpy as np

from hustings.llm.fitting import minimise_with_adam


class Forest:
    """A batch of trees. Each node has a row of feature ids, a depth and, unless a root, a parent."""

    def __init__(self, features: np.ndarray, parents: np.ndarray, depths: np.ndarray):
        self.features = features
        self.parents = parents
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.cumsum(np.bincount(depths))[:-1]
        )


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: ``weights[feature, state]`` and ``links[parent_state, child_state]``."""

    weights: np.ndarray
    links: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability of each state at each node."""
        return self.expectations(forest)[0]

    def expectations(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected edge count for each pair of states."""
        edge_potentials = np.exp(self.links)
        log_beliefs = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in forest.features.T
        )
        upward_pass = []
        for nodes in reversed(forest.levels):
            subtree_beliefs = _softmax(log_beliefs[nodes])
            message = subtree_beliefs @ edge_potentials.T
            np.add.at(log_beliefs, forest.parents[nodes], np.log(message))
            upward_pass.append((nodes, subtree_beliefs, message))

        marginals = np.empty_like(log_beliefs)
        pair_weights = np.zeros_like(edge_potentials)
        marginals[forest.roots] = _softmax(log_beliefs[forest.roots])
        for nodes, subtree_beliefs, message in reversed(upward_pass):
            parent_message = marginals[forest.parents[nodes]] / message
            marginals[nodes] = subtree_beliefs * (parent_message @ edge_potentials)
            pair_weights += parent_message.T @ subtree_beliefs
        return marginals, pair_weights * edge_potentials


def fit_random_field(
    forest: Forest,
    labels: np.ndarray,
    feature_count: int,
    state_count: int,
    l2_penalty: float = 1.0,
    steps: int = 80,
) -> RandomField:
    """Maximise the likelihood of the nodes' ``labels`` under a Gaussian prior on the weights."""
    observed = np.eye(state_count)[labels]
    children = np.setdiff1d(np.arange(len(labels)), forest.roots)
    observed_pairs = observed[forest.parents[children]].T @ observed[children]
    feature_ids = forest.features.ravel().astype(np.intp)
    features_per_node = forest.features.shape[1]

    def build_model(params: np.ndarray) -> RandomField:
        return RandomField(params[:feature_count], params[feature_count:])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected_pairs = build_model(params).expectations(forest)
        state_grads = [
            np.bincount(
                feature_ids, np.repeat(residual, features_per_node), feature_count
            )
            for residual in (marginals - observed).T
        ]
        return (
            np.vstack([np.column_stack(state_grads), expected_pairs - observed_pairs])
            + l2_penalty * params
        )

    initial_params = np.zeros((feature_count + state_count, state_count))
    return build_model(
        minimise_with_adam(compute_gradient, initial_params, steps, rate=0.3)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
