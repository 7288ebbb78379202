"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

A label sequence scores ``weights @ features`` for each element labelled 1, plus ``coupling`` for each pair of
linked neighbours with the same label. Sequences are concatenated; ``linked`` is false at the start of each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Log-odds are clipped to this magnitude so that products of a few odds do not overflow.
_MAX_LOG_ODDS = 100

_MAX_ITERATIONS = 80
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class LinearChainCRF:
    """Parameters of a binary linear-chain CRF."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given its full sequence."""
        return self._forward_backward(features, linked)[0]

    def loss(
        self, features: np.ndarray, linked: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the labels' negative log-likelihood and its gradient with respect to the weights and coupling."""
        marginals, expected_agreements, log_partition = self._forward_backward(
            features, linked
        )
        agreements = np.count_nonzero(linked[1:] & (labels[1:] == labels[:-1]))
        score = labels @ (features @ self.weights) + self.coupling * agreements
        return log_partition - score, np.append(
            (marginals - labels) @ features, expected_agreements - agreements
        )

    def _forward_backward(
        self, features: np.ndarray, linked: np.ndarray
    ) -> tuple[np.ndarray, float, float]:
        logits = features @ self.weights
        odds = np.exp(logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        transition_in = np.where(
            linked, np.exp(np.clip(self.coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)), 1.0
        )
        transition_out = np.roll(transition_in, -1)
        forward = _forward_pass(odds, transition_in)
        backward = _forward_pass(odds[::-1], transition_out[::-1])[::-1]
        posterior_odds = forward / odds * backward
        same_label_weight = transition_in[1:] * (1 + forward[:-1] * backward[1:])
        expected_agreements = (
            same_label_weight / (same_label_weight + forward[:-1] + backward[1:])
        )[linked[1:]].sum()
        log_partition = (
            np.log(forward + transition_out).sum()
            + (logits - _MAX_LOG_ODDS).clip(0).sum()
        )
        return posterior_odds / (1 + posterior_odds), expected_agreements, log_partition


def fit_crf(
    features: np.ndarray,
    linked: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    l2_penalty: float,
) -> LinearChainCRF:
    """Fit the MAP model under a Gaussian prior with mean ``prior`` and precision ``l2_penalty``."""
    prior_mean = np.append(prior.weights, prior.coupling)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = LinearChainCRF(params[:-1], params[-1]).loss(
            features, linked, labels
        )
        deviation = params - prior_mean
        return (
            loss + l2_penalty * (deviation @ deviation) / 2,
            gradient + l2_penalty * deviation,
        )

    best_params = _minimise_lbfgs(objective, prior_mean)
    return LinearChainCRF(best_params[:-1], float(best_params[-1]))


def _forward_pass(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each element's odds of label 1, given it and its predecessors. A transition of 1 resets the chain."""
    message = 1.0
    steps = zip(odds.tolist(), transitions.tolist())
    return np.array(
        [
            message := emission * (message * transition + 1) / (message + transition)
            for emission, transition in steps
        ]
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) < 1e-6 * max(value, 1):
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
