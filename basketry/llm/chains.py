"""Batched linear-chain models: Viterbi decoding, forward-backward and CRF fitting.

Sequences are concatenated, with one row of state scores per element and one length per sequence.
Each time step is vectorised over all active sequences, so no padding or truncation is needed.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from basketry.llm.texts import lengths_to_offsets, offsets_to_segment_ids


class _TimeMajorLayout(Sequence):
    """A time-major layout in which ``order`` sorts elements by position within their sequence.

    Each item is a pair of slices into the reordered elements: the previous and current time step.
    """

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        bounds = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
        step_ids = offsets_to_segment_ids(bounds)
        self.order = starts[np.arange(len(step_ids)) - bounds[step_ids]] + step_ids
        self._bounds = bounds.tolist()

    def __len__(self) -> int:
        return max(len(self._bounds) - 2, 0)

    def __getitem__(self, step: int) -> tuple[slice, slice]:
        prev_start = self._bounds[step]
        start = self._bounds[step + 1]
        end = self._bounds[step + 2]
        return slice(prev_start, prev_start + end - start), slice(start, end)


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray | float
) -> np.ndarray:
    """Return each element's state on its sequence's best path. Ties go to the lower state.

    ``transitions`` scores each transition from one state (row) to the next (column). A negative
    scalar scores all state changes equally, which makes decoding linear in the number of states.
    """
    layout = _TimeMajorLayout(lengths)
    trellis = np.ascontiguousarray(scores.take(layout.order, axis=0).T)
    is_uniform = np.isscalar(transitions)
    trans = (
        transitions * (1 - np.eye(len(trellis))) if is_uniform else transitions
    ).astype(trellis.dtype)
    for prev, curr in layout:
        prev_scores = trellis[:, prev] - trellis[:, prev].max(axis=0)
        if is_uniform:
            trellis[:, curr] += np.maximum(prev_scores, transitions)
        else:
            trellis[:, curr] += (prev_scores[:, None, :] + trans[:, :, None]).max(
                axis=0
            )
    path = trellis.argmax(axis=0)
    for prev, curr in reversed(layout):
        path[prev] = (trellis[:, prev] + trans.take(path[curr], axis=1)).argmax(axis=0)
    states = np.empty_like(path)
    states[layout.order] = path
    return states


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-element state marginals, expected transition counts and the log normaliser."""
    layout = _TimeMajorLayout(lengths)
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores - max_scores)[layout.order]
    exp_trans = np.exp(transitions)
    scales = potentials.sum(axis=1, keepdims=True)
    forward = potentials / scales
    for prev, curr in layout:
        unnormalised = forward[prev] @ exp_trans * potentials[curr]
        scales[curr] = unnormalised.sum(axis=1, keepdims=True)
        forward[curr] = unnormalised / scales[curr]
    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_trans)
    for prev, curr in reversed(layout):
        message = backward[curr] * potentials[curr] / scales[curr]
        backward[prev] = message @ exp_trans.T
        pair_sums += forward[prev].T @ message
    marginals = np.empty_like(forward)
    marginals[layout.order] = forward * backward
    return (
        marginals,
        pair_sums * exp_trans,
        float(np.log(scales).sum() + max_scores.sum()),
    )


def shift_within_sequences(
    values: np.ndarray, lengths: np.ndarray, distance: int, absent=0
) -> np.ndarray:
    """Return the value ``distance`` positions ahead in each sequence, or ``absent`` if none."""
    shifted = np.roll(values, -distance, axis=0)
    offsets = lengths_to_offsets(lengths)
    fill_lengths = np.minimum(lengths, abs(distance))
    fill_starts = offsets[1:] - fill_lengths if distance > 0 else offsets[:-1]
    for i in range(abs(distance)):
        shifted[fill_starts[fill_lengths > i] + i] = absent
    return shifted


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain conditional random field with feature-state weights and transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        states: np.ndarray,
        lengths: np.ndarray,
        n_states: int,
        l2: float,
    ) -> "ChainCrf":
        """Fit the model to labelled sequences by maximum likelihood with L2 regularisation."""
        one_hot = np.eye(n_states)[states]
        observed_counts = one_hot.T @ shift_within_sequences(one_hot, lengths, 1)

        def unpack(params: np.ndarray) -> list[np.ndarray]:
            return np.split(params.reshape(-1, n_states), [features.shape[1]])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(params)
            scores = features @ weights
            marginals, expected_counts, log_z = forward_backward(
                scores, lengths, transitions
            )
            loss = (
                log_z - (scores * one_hot).sum() - (transitions * observed_counts).sum()
            )
            grad = np.vstack(
                [features.T @ (marginals - one_hot), expected_counts - observed_counts]
            )
            return loss + l2 / 2 * params @ params, grad.ravel() + l2 * params

        initial_params = np.zeros((features.shape[1] + n_states) * n_states)
        return cls(*unpack(_minimise_lbfgs(loss_and_gradient, initial_params)))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 150,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, grad = objective(params)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(grad, history)
        if -(grad @ step) <= tolerance * max(loss, 1):
            break
        new_loss, new_grad = objective(params + step)
        while not new_loss <= loss + 1e-4 * (grad @ step):
            step /= 2
            new_loss, new_grad = objective(params + step)
        history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
