"""Training and exact sum-product inference for a tree-structured conditional random field (CRF).

Each node's categorical features determine the pairwise potential between its state and its parent's.
"""

import numpy as np

# Node states: a container enclosing the article, the article or a part of it, and everything else.
FRAME, CONTENT, BOILERPLATE = STATES = range(3)

_STEPS = 120
_LEARNING_RATE = 0.12
_L2_PENALTY = 0.3


class Trees:
    """A forest stored as a parent array. Roots have parent -1, and every parent precedes its children."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        order = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            order, np.flatnonzero(np.diff(depth[order])) + 1
        )

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parent[nodes], totals[nodes])
        return totals

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        totals = values.astype(float)
        for nodes in self.levels:
            totals[nodes] += totals[self.parent[nodes]]
        return totals

    def edge_marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute edge marginals from log potentials, both indexed by [node, parent state, node state].

        Messages pass up from the leaves, then beliefs pass down from the roots, whose parent state is ``FRAME``.
        """
        messages = np.zeros(log_potentials.shape[:2])
        conditionals = np.empty(log_potentials.shape)
        for nodes in [*reversed(self.levels), self.roots]:
            logits = log_potentials[nodes] + messages[nodes, None, :]
            max_logit = np.maximum.reduce([logits[:, :, state] for state in STATES])
            weights = np.exp(logits - max_logit[:, :, None])
            normalizer = weights @ np.ones(len(STATES))
            conditionals[nodes] = weights / normalizer[:, :, None]
            if nodes is not self.roots:
                np.add.at(messages, self.parent[nodes], max_logit + np.log(normalizer))
        marginals = np.zeros(log_potentials.shape)
        marginals[self.roots, FRAME] = conditionals[self.roots, FRAME]
        for nodes in self.levels:
            parent_marginals = np.ones(len(STATES)) @ marginals[self.parent[nodes]]
            marginals[nodes] = parent_marginals[:, :, None] * conditionals[nodes]
        return marginals


def compute_state_marginals(
    weights: np.ndarray, trees: Trees, features: np.ndarray
) -> np.ndarray:
    """Return each node's marginal state probabilities. ``features`` holds per-node row indices into ``weights``."""
    return trees.edge_marginals(sum(weights[column] for column in features.T)).sum(
        axis=1
    )


def train(
    trees: Trees, features: np.ndarray, states: np.ndarray, width: int
) -> np.ndarray:
    """Fit weights for ``width`` features with Adam, maximizing the likelihood of ``states`` under a Gaussian prior."""
    unique_features, inverse = np.unique(features, axis=0, return_inverse=True)
    num_state_pairs = len(STATES) ** 2
    flat_indices = (
        inverse.reshape(-1, 1) * num_state_pairs + np.arange(num_state_pairs)
    ).ravel()
    observed = np.zeros((len(states), len(STATES), len(STATES)))
    observed[
        np.arange(len(states)),
        np.where(trees.parent < 0, FRAME, states[trees.parent]),
        states,
    ] = 1
    weights = np.zeros((width, *observed.shape[1:]))
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        expected = trees.edge_marginals(
            weights[unique_features].sum(axis=1)[inverse.ravel()]
        )
        residuals = np.bincount(flat_indices, (expected - observed).ravel()).reshape(
            len(unique_features), 1, *observed.shape[1:]
        )
        gradient = _L2_PENALTY * weights
        np.add.at(gradient, unique_features, residuals)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * np.sqrt(1 - 0.9**step)
            / (1 - 0.8**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
