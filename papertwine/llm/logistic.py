"""Logistic regression for bounded samples with a small number of features."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to a probability distribution."""
    scores = np.exp(logits - logits.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit weights with an L2 penalty centred on ``prior``. Return ``prior`` for empty input."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - labels * logits
        return log_loss.sum() + ridge * ((weights - prior) ** 2).sum() / 2

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + ridge * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
