"""Test CRF message passing against brute-force enumeration of all labellings."""

from itertools import product

import numpy as np
import pytest

from tallydesk.llm.crf import (
    Forest,
    fit_crf,
    compute_node_scores,
    sum_product,
    viterbi_forward,
    viterbi_backtrack,
)


def enumerate_labellings(
    parent: list[int], depth: list[int], seed: int
) -> tuple[tuple, dict[tuple, float]]:
    """Return a random three-state CRF over a forest and the score of every possible labelling."""
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (3, len(parent)))
    transitions = rng.normal(0, 2, (3, 3))
    labelling_scores = {
        states: sum(
            scores[state, node]
            + (transitions[states[parent[node]], state] if depth[node] else 0)
            for node, state in enumerate(states)
        )
        for states in product(range(3), repeat=len(parent))
    }
    return (
        Forest(np.array(parent), np.array(depth)),
        scores,
        transitions,
    ), labelling_scores


def viterbi_with_split(
    chains: Forest, scores: np.ndarray, transitions: np.ndarray, split_at: int = 0
) -> list[int]:
    """Run Viterbi decoding in two segments, carrying the path scores across the boundary at ``split_at``."""
    scores, transitions = (
        np.rint(values * 1e9).astype(np.int64) for values in (scores, transitions)
    )
    is_root = np.isin(np.arange(scores.shape[1]), chains.roots)
    head_backpointers, path_scores = viterbi_forward(
        scores[:, :split_at],
        is_root[:split_at],
        transitions,
        np.zeros(len(scores), np.int64),
    )
    tail_backpointers, path_scores = viterbi_forward(
        scores[:, split_at:], is_root[split_at:], transitions, path_scores
    )
    tail_states, boundary_state = viterbi_backtrack(
        tail_backpointers, path_scores.argmax()
    )
    return [*viterbi_backtrack(head_backpointers, boundary_state)[0], *tail_states]


@pytest.mark.parametrize("seed", range(3))
def test_forest_marginals_match_brute_force(seed):
    parent = [0, 0, 1, 1, 0, 5, 5]
    depth = [0, 1, 2, 2, 1, 0, 1]
    crf, labelling_scores = enumerate_labellings(parent, depth, seed)
    log_partition = np.logaddexp.reduce(list(labelling_scores.values()))
    marginals = np.zeros((3, 7))
    pair_marginals = np.zeros((3, 3))
    for states, score in labelling_scores.items():
        marginals[states, range(7)] += np.exp(score - log_partition)
        for node in np.flatnonzero(depth):
            pair_marginals[states[parent[node]], states[node]] += np.exp(
                score - log_partition
            )
    for actual, expected in zip(
        sum_product(*crf), (marginals, pair_marginals, log_partition)
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(3))
def test_viterbi_finds_best_path_for_multiple_chains(seed):
    crf, labelling_scores = enumerate_labellings(
        [-1, 0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 0, 0, 1], seed
    )
    assert {tuple(viterbi_with_split(*crf, split_at)) for split_at in range(8)} == {
        max(labelling_scores, key=labelling_scores.get)
    }


def test_fit_learns_transitions_to_label_featureless_nodes():
    chains = Forest(np.arange(40) - 1, np.arange(40) % 4)
    states = np.array([0, 1, 0, 1, 1, 0, 1, 0] * 5)
    weights, transitions = fit_crf(
        chains, chains.roots, states[chains.roots], states, (2, 2), penalty=0.1
    )
    scores = compute_node_scores(weights, chains.roots, states[chains.roots], 40)
    assert viterbi_with_split(chains, scores, transitions) == states.tolist()
