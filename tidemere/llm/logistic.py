"""Logistic regression on a bounded sample with a few hundred features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 40
_INTERCEPT_PENALTY = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(log_odds, np.float64) / 2)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds, summed row by row so that results don't depend on how rows are batched."""
        return (np.ascontiguousarray(features) * self.weights).sum(
            axis=1
        ) + self.intercept


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1.0,
    prior_weight: float = 0.0,
) -> LogisticModel:
    """Maximise the likelihood by Newton's method, with an L2 penalty that shrinks each weight towards `prior_weight`.

    The intercept is weakly regularised towards 0, so that a solution exists even for single-class or empty input.
    """
    design = np.column_stack(
        [features.astype(np.float32), np.ones(len(features), np.float32)]
    )
    prior = np.append(np.full(features.shape[1], prior_weight), 0.0)
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return (design @ weights.astype(np.float32)).astype(np.float64)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * log_odds(weights)).sum()
            + penalties @ (weights - prior) ** 2 / 2
        )

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(log_odds(weights))
        gradient = (probabilities - labels).astype(np.float32) @ design + penalties * (
            weights - prior
        )
        weighted_design = (
            design
            * np.sqrt(probabilities * (1 - probabilities)).astype(np.float32)[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-2:
            break
        current_loss = loss(weights)
        step_sizes = (0.5**halvings for halvings in range(20))
        weights = weights - step * next(
            (size for size in step_sizes if loss(weights - size * step) < current_loss),
            0,
        )
    return LogisticModel(weights[:-1], float(weights[-1]))
