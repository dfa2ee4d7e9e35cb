"""Test the batched linear-chain algorithms against brute-force path enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from basketry.llm.chains import (
    ChainCrf,
    forward_backward,
    shift_within_sequences,
    viterbi,
)

LENGTHS = np.array([3, 0, 1, 6, 2, 6, 0])


def score_all_paths(scores, transitions):
    paths = product(range(len(transitions)), repeat=len(scores))
    return {
        path: sum(scores[i, state] for i, state in enumerate(path))
        + sum(transitions[state_pair] for state_pair in pairwise(path))
        for path in paths
    }


@pytest.fixture
def scores():
    return np.random.default_rng(1).normal(size=(LENGTHS.sum(), 3))


def split_sequences(scores):
    return np.split(scores, np.cumsum(LENGTHS)[:-1])


@pytest.mark.parametrize(
    "transitions", [np.random.default_rng(2).normal(size=(3, 3)), -0.8]
)
def test_viterbi_finds_the_best_path(scores, transitions):
    matrix = transitions * (1 - np.eye(3)) if np.isscalar(transitions) else transitions
    path_scores = [
        score_all_paths(sequence, matrix) for sequence in split_sequences(scores)
    ]
    expected = [state for paths in path_scores for state in max(paths, key=paths.get)]
    assert viterbi(scores, LENGTHS, transitions).tolist() == expected


def test_marginals_are_sums_over_all_paths(scores):
    transitions = np.random.default_rng(2).normal(size=(3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    log_normaliser = 0
    for sequence in split_sequences(scores):
        weights = {
            path: np.exp(score)
            for path, score in score_all_paths(sequence, transitions).items()
        }
        total = sum(weights.values())
        log_normaliser += np.log(total)
        marginals.append(
            sum(np.eye(3)[list(path)] * w / total for path, w in weights.items())
        )
        for path, weight in weights.items():
            for state_pair in pairwise(path):
                transition_counts[state_pair] += weight / total
    results = forward_backward(scores, LENGTHS, transitions)
    for actual, expected in zip(
        results, (np.vstack(marginals), transition_counts, log_normaliser)
    ):
        np.testing.assert_allclose(actual, expected)


def test_shift_respects_sequence_boundaries():
    values = np.arange(1, 7)
    lengths = np.array([1, 0, 3, 2])
    assert shift_within_sequences(values, lengths, 1).tolist() == [0, 3, 4, 0, 6, 0]
    assert shift_within_sequences(values, lengths, -2, absent=9).tolist() == [
        9,
        9,
        9,
        2,
        9,
        9,
    ]


def test_crf_learns_alternating_states_from_transitions():
    lengths = np.full(20, 6)
    states = np.tile([1, 0], 60)
    is_first = np.tile([[1.0], [0], [0], [0], [0], [0]], (20, 1))
    crf = ChainCrf.fit(is_first, states, lengths, n_states=2, l2=0.1)
    assert (viterbi(is_first @ crf.weights, lengths, crf.transitions) == states).all()
