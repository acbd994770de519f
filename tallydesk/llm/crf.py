"""Conditional random fields over forests. A linear chain is a tree in which every node has one child.

Trees are processed in batches, one depth level at a time. Score arrays have shape ``(n_states, n_nodes)``, and
``transitions[a, b]`` is the score of a child in state ``b`` given a parent in state ``a``.
"""

from collections import deque
from collections.abc import Callable
from math import isqrt

import numpy as np

from tallydesk.llm.batches import sizes_to_offsets

# Prevents an optimiser trial step from overflowing the potentials.
_MAX_STEP_SIZE = 50.0


class Forest:
    """A forest stored as an array of parent indices. Roots have depth 0, and their parent index is ignored."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        self.parent = parent
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), sizes_to_offsets(np.bincount(depth))[1:-1]
        )


def sum_product(
    forest: Forest, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute node marginals, expected transition counts and the log partition function."""
    potentials = np.exp(transitions)
    inside = scores.astype(np.float64)
    upward_messages = []
    for nodes in reversed(forest.levels):
        subtree_scores = inside.take(nodes, axis=1)
        log_scale = subtree_scores.max(axis=0)
        belief = np.exp(subtree_scores - log_scale)
        message = potentials @ belief
        for state_scores, log_message in zip(inside, np.log(message) + log_scale):
            np.add.at(state_scores, forest.parent[nodes], log_message)
        upward_messages.append((nodes, belief, message))

    marginals = np.empty_like(inside)
    expected_transitions = np.zeros_like(potentials)
    root_log_z = np.logaddexp.reduce(inside[:, forest.roots], axis=0)
    marginals[:, forest.roots] = np.exp(inside[:, forest.roots] - root_log_z)
    for nodes, belief, message in reversed(upward_messages):
        downward_message = marginals.take(forest.parent[nodes], axis=1) / message
        marginals[:, nodes] = belief * (potentials.T @ downward_message)
        expected_transitions += potentials * (downward_message @ belief.T)
    return marginals, expected_transitions, float(root_log_z.sum())


def viterbi_forward(
    scores: np.ndarray,
    is_chain_start: np.ndarray,
    transitions: np.ndarray,
    carry_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass over a sequence and return the backpointers and final scores.

    The sequence is split into blocks for vectorised processing. The first pass computes each block's best score for
    every pair of entry and exit states, which is used to propagate the true scores across blocks for the second pass.
    With integer scores, the result exactly matches the sequential algorithm.

    Args:
        is_chain_start: Mask of nodes that start a chain and therefore have no incoming transition.
        carry_scores: Final scores of the preceding sequence; arbitrary if this sequence starts a chain.
    """
    n_states, n_nodes = scores.shape
    emissions = _to_blocks(scores, 0)
    has_transition = _to_blocks(~is_chain_start, False)

    def score_candidates(best_scores: np.ndarray, step: int) -> np.ndarray:
        return best_scores[..., :, None, :] + (
            transitions[:, :, None] * has_transition[step] + emissions[step]
        )

    transfer_scores = score_candidates(np.zeros_like(emissions[0]), 0)
    for step in range(1, len(emissions)):
        transfer_scores = score_candidates(transfer_scores, step).max(axis=1)
    best_scores = np.empty_like(emissions[0])
    for block in range(best_scores.shape[1]):
        best_scores[:, block] = carry_scores
        carry_scores = (carry_scores[:, None] + transfer_scores[:, :, block]).max(
            axis=0
        )

    backpointers = np.empty(emissions.shape, np.int8)
    for step in range(len(emissions)):
        # Pack the state into the lowest digit so a single max gives both the score and the first argmax.
        packed = (
            score_candidates(best_scores, step) * n_states
            - np.arange(n_states)[:, None, None]
        ).max(axis=0)
        best_scores = -(-packed // n_states)
        backpointers[step] = best_scores * n_states - packed
        if n_nodes and step == (n_nodes - 1) % len(emissions):
            carry_scores = best_scores[:, -1] - best_scores[:, -1].max()
    return _from_blocks(backpointers, n_nodes), carry_scores


def viterbi_backtrack(
    backpointers: np.ndarray, last_state: int
) -> tuple[np.ndarray, int]:
    """Return the best state path ending in ``last_state``, and the state immediately before the sequence."""
    n_states, n_nodes = backpointers.shape
    block_pointers = _to_blocks(backpointers, np.arange(n_states)[:, None])
    blocks = np.arange(block_pointers.shape[2])
    paths_by_exit = np.empty_like(block_pointers)
    states = np.arange(n_states)[:, None]
    for step in reversed(range(len(block_pointers))):
        paths_by_exit[step], states = states, block_pointers[step][states, blocks]
    exit_states = np.empty_like(blocks)
    for block in reversed(blocks):
        exit_states[block], last_state = last_state, int(states[last_state, block])
    return _from_blocks(paths_by_exit[:, exit_states, blocks], n_nodes), last_state


def _to_blocks(values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
    """Pad and split the last axis into blocks, with the position within a block as a new first axis."""
    *leading_dims, length = values.shape
    block_size = isqrt(length // 8) + 1
    padded = np.empty(
        (*leading_dims, -(-length // block_size) * block_size), values.dtype
    )
    padded[..., :length], padded[..., length:] = values, fill_value
    return np.moveaxis(padded.reshape(*leading_dims, -1, block_size), -1, 0).copy()


def _from_blocks(blocks: np.ndarray, length: int) -> np.ndarray:
    return np.moveaxis(blocks, 0, -1).reshape(*blocks.shape[1:-1], -1)[..., :length]


def compute_node_scores(
    weights: np.ndarray, node_ids: np.ndarray, feature_ids: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Sum the feature weights for each state and node, given sparse ``(node, feature)`` index pairs."""
    return np.array(
        [
            np.bincount(node_ids, state_weights[feature_ids], n_nodes)
            for state_weights in weights
        ]
    )


def fit_crf(
    forest: Forest,
    node_ids: np.ndarray,
    feature_ids: np.ndarray,
    states: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
    max_iter: int = 80,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions by maximising the L2-penalised likelihood. ``shape`` is ``(n_states, n_features)``."""
    n_states, n_features = shape
    observed = np.eye(n_states)[:, states]
    observed_transitions = np.zeros((n_states, n_states))
    for nodes in forest.levels:
        np.add.at(
            observed_transitions, (states[forest.parent[nodes]], states[nodes]), 1
        )

    # Precondition so frequent features take smaller steps than rare ones, which converges much faster.
    counts = np.append(
        np.bincount(feature_ids, minlength=n_features), observed_transitions.sum(axis=0)
    )
    scale = (1 + counts) ** -0.25

    def loss_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = x * scale
        weights, transitions = np.hsplit(parameters, [n_features])
        scores = compute_node_scores(weights, node_ids, feature_ids, len(states))
        marginals, expected_transitions, log_z = sum_product(
            forest, scores, transitions
        )
        loss = (
            log_z
            - (scores * observed).sum()
            - (transitions * observed_transitions).sum()
        )
        gradient = np.hstack(
            [
                compute_node_scores(
                    marginals - observed, feature_ids, node_ids, n_features
                ),
                expected_transitions - observed_transitions,
            ]
        )
        return (
            loss + penalty / 2 * (parameters**2).sum(),
            (gradient + penalty * parameters) * scale,
        )

    solution = (
        _minimise_lbfgs(
            loss_and_gradient, np.zeros((n_states, n_features + n_states)), max_iter
        )
        * scale
    )
    return solution[:, :n_features].copy(), solution[:, n_features:].copy()


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append((delta_x * direction).sum() / (delta_x * delta_grad).sum())
            direction -= alphas[-1] * delta_grad
        if history:
            direction *= (history[-1][0] * history[-1][1]).sum() / (
                history[-1][1] ** 2
            ).sum()
        for delta_x, delta_grad in history:
            direction += delta_x * (
                alphas.pop()
                - (delta_grad * direction).sum() / (delta_x * delta_grad).sum()
            )

        step = -direction / max(
            1.0, np.abs(direction).max() / (_MAX_STEP_SIZE if history else 1)
        )
        while (trial := objective(x + step))[0] > value + 1e-4 * (
            gradient * step
        ).sum():
            step /= 2
        if trial[0] >= value:
            break
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x
