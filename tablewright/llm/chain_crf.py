"""A linear-chain conditional random field with two labels, bad (0) and good (1), vectorized over many chains.

Chains are concatenated in flat arrays and delimited by their lengths. With two labels, every message of the
forward-backward algorithm is a single log-odds value.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import offsets_from_sizes

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 150


class ChainCrf(NamedTuple):
    """A model that scores a labelling as `features @ weights` at each good position plus `transitions[prev, next]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission log-odds of each position from its features."""
        return features @ self.weights

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the probability that each position is good, marginalized over all labellings of its chain."""
        forward, backward = self._messages(emissions, lengths)
        return _sigmoid(forward + backward)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient, ordered as weights then transitions."""
        emissions = self.emissions(features)
        forward, backward = self._messages(emissions, lengths)
        chain_ends = np.cumsum(lengths) - 1
        edge_starts = np.delete(np.arange(len(labels)), chain_ends)

        log_normalizers = np.logaddexp(
            self.transitions[0, 0], forward[edge_starts] + self.transitions[1, 0]
        )
        log_partition = (
            log_normalizers.sum() + np.logaddexp(0, forward[chain_ends]).sum()
        )
        observed_counts = np.bincount(
            2 * labels[edge_starts] + labels[edge_starts + 1], minlength=4
        )

        left = forward[edge_starts]
        right = (emissions + backward)[edge_starts + 1]
        pair_scores = np.array(
            [np.zeros_like(left), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)

        gradient = np.append(
            (_sigmoid(forward + backward) - labels) @ features,
            expected_counts - observed_counts,
        )
        return (
            log_partition
            - emissions @ labels
            - observed_counts @ self.transitions.ravel(),
            gradient,
        )

    def _messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each position's forward and backward log-odds. Only the forward one includes its own emission."""
        steps = list(_iter_step_indices(lengths))
        forward = emissions.astype(float)
        backward = np.zeros(len(emissions))
        for indices in steps:
            forward[indices] += _compute_message(forward[indices - 1], self.transitions)
        for indices in reversed(steps):
            backward[indices - 1] = _compute_message(
                emissions[indices] + backward[indices], self.transitions.T
            )
        return forward, backward


def fit_chain_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> ChainCrf:
    """Fit a model by maximum likelihood with L2 regularization. With no chains, all parameters are 0."""

    def build_model(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(parameters).loss(features, lengths, labels)
        return (
            loss + l2_penalty / 2 * parameters @ parameters,
            gradient + l2_penalty * parameters,
        )

    return build_model(_minimize_lbfgs(objective, np.zeros(features.shape[1] + 4)))


def _iter_step_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each time step after the first, yield its flat index in every chain long enough to have that step."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets_from_sizes(lengths)[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    for step, num_chains in zip(
        steps, np.searchsorted(-lengths[longest_first], -steps), strict=True
    ):
        yield starts[:num_chains] + step


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    (bad_bad, bad_good), (good_bad, good_good) = transitions.tolist()
    return np.logaddexp(bad_good, log_odds + good_good) - np.logaddexp(
        bad_bad, log_odds + good_bad
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective that returns (value, gradient), using L-BFGS with backtracking."""
    (value, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= 1e-6 * (1 + abs(value)):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximation, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
