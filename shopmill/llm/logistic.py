"""Logistic regression on a small table, such as counts that Spark has aggregated."""

from __future__ import annotations

import numpy as np

NEWTON_ITERATIONS, RIDGE = 25, 0.05


def fit_logistic(
    features: np.ndarray, counts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method; return the feature weights, then the bias."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (counts * (predicted - targets)) + RIDGE * weights
        hessian = (design.T * counts * predicted * (1 - predicted)) @ design
        weights -= np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
