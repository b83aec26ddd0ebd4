"""Convert model scores into calibrated probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights for a small feature set using Newton's method.

    Laplace smoothing moves the labels slightly away from 0 and 1 so that the weights stay finite
    when the classes are separable.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.pinv(hessian) @ (features.T @ (predicted - targets))
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return weights
