"""Train a classifier from the votes of noisy labeling functions, without ground-truth labels.

The label model and the classifier need only the frequency of each pattern of votes and features.
Spark counts the patterns over the full dataset; the number of patterns does not grow with its size.
"""

from __future__ import annotations

import numpy as np


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float, n_iterations: int = 200
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, using expectation-maximisation.

    `votes` has a row per pattern and a column per labeling function, holding 1, -1 or 0 (abstain).
    Estimates are smoothed with 9 correct pseudo-votes in 10, so one that always abstains gets 0.9.
    """
    reliabilities = np.full(votes.shape[1], 0.9)
    for _ in range(n_iterations):
        p_positive = posterior(votes, reliabilities, prior)[:, None]
        n_correct = counts @ np.where(
            votes > 0, p_positive, (votes < 0) * (1 - p_positive)
        )
        reliabilities = np.clip(
            (n_correct + 9) / (counts @ (votes != 0) + 10), 0.5, 0.999
        )
    return reliabilities


def posterior(votes: np.ndarray, reliabilities: np.ndarray, prior: float) -> np.ndarray:
    """Return each pattern's probability of being positive, assuming independent labeling errors."""
    return _sigmoid(log_odds(prior) + votes @ log_odds(reliabilities))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    offset: float,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using Newton's method with bounded steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = _sigmoid(offset + features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
