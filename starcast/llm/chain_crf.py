"""A binary linear-chain conditional random field (CRF), vectorised across sequences."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-8


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_parameters: int
) -> np.ndarray:
    """Minimise a convex objective that returns ``(value, gradient)``, using BFGS with backtracking line search."""
    point = np.zeros(n_parameters)
    inv_hessian = np.eye(n_parameters)
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ gradient
        if -gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        if (curvature := step @ gradient_delta) > 0:
            update_matrix = (
                np.eye(n_parameters) - np.outer(step, gradient_delta) / curvature
            )
            inv_hessian = (
                update_matrix @ inv_hessian @ update_matrix.T
                + np.outer(step, step) / curvature
            )
    return point


class _Messages(NamedTuple):
    """Forward messages, emission scores (``own``) and backward messages per position, as log odds of label 1.

    The forward message includes the position's emission score; the backward message excludes it.
    """

    forward: np.ndarray
    own: np.ndarray
    backward: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission score ``features @ weights`` for label 1 and ``transitions[a, b]`` for adjacent labels a, b.

    Sequences are concatenated in ``features``, are delimited by ``offsets`` and must be non-empty.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainCrf":
        """Fit the CRF by maximum likelihood, with an L2 ``penalty`` on all parameters."""
        to_positions = np.delete(np.arange(len(labels)), offsets[:-1])
        observed = np.append(
            labels @ features,
            np.bincount(
                2 * labels[to_positions - 1] + labels[to_positions], minlength=4
            ),
        )

        def build_model(parameters: np.ndarray) -> "ChainCrf":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            messages = model._messages(features, offsets)
            marginals = logistic(messages.forward + messages.backward)
            expected = np.append(
                marginals @ features,
                model._expected_transitions(messages, to_positions),
            )
            loss = (
                messages.log_partition
                - observed @ parameters
                + penalty * parameters @ parameters / 2
            )
            return loss / (len(labels) + 1), (
                expected - observed + penalty * parameters
            ) / (len(labels) + 1)

        return build_model(_minimize(objective, len(observed)))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the probability of label 1 at each position using the forward-backward algorithm."""
        messages = self._messages(features, offsets)
        return logistic(messages.forward + messages.backward)

    def _messages(self, features: np.ndarray, offsets: np.ndarray) -> _Messages:
        emissions = features @ self.weights
        # Sort sequences by descending length so that those still active at each time step form a prefix.
        negated_lengths = -np.diff(offsets)
        order = np.argsort(negated_lengths)
        n_active = np.searchsorted(
            negated_lengths[order], -np.arange(1, -negated_lengths.min(initial=0))
        )
        steps = [
            offsets[order[:n_sequences]] + t
            for t, n_sequences in enumerate(n_active, start=1)
        ]

        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        forward = emissions.copy()
        backward = np.zeros(len(emissions))
        log_partition = 0.0
        for positions in steps:
            left = forward[positions - 1]
            score_0 = np.logaddexp(trans_00, left + trans_10)
            forward[positions] += np.logaddexp(trans_01, left + trans_11) - score_0
            log_partition += score_0.sum()
        for positions in reversed(steps):
            right = emissions[positions] + backward[positions]
            backward[positions - 1] = np.logaddexp(
                trans_10, trans_11 + right
            ) - np.logaddexp(trans_00, trans_01 + right)
        return _Messages(
            forward,
            emissions,
            backward,
            log_partition + np.logaddexp(0, forward[offsets[1:] - 1]).sum(),
        )

    def _expected_transitions(
        self, messages: _Messages, to_positions: np.ndarray
    ) -> np.ndarray:
        left = messages.forward[to_positions - 1]
        right = messages.own[to_positions] + messages.backward[to_positions]
        scores = np.stack(
            [np.zeros(len(to_positions)), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        exp_scores = np.exp(scores - scores.max(axis=0))
        return (exp_scores / exp_scores.sum(axis=0)).sum(axis=1)
