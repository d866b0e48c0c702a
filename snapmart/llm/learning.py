"""Numerical routines shared by the corpus classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            parameters, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty and return its weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty / 2 * weights @ weights

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features
        grad = (probs - labels) @ features + penalty * weights
        return -np.linalg.solve(hessian + penalty * np.eye(len(weights)), grad)

    return _minimize_with_backtracking(loss, newton_step, features.shape[1])


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its weights and bias."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features *= signs[:, None]

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - signed_features @ weights.astype(signed_features.dtype), 0
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge_losses(weights) ** 2

    def newton_step(weights: np.ndarray) -> np.ndarray:
        support = np.flatnonzero(slack := hinge_losses(weights))
        scales = np.sqrt(costs[support], dtype=signed_features.dtype)
        scaled = signed_features[support]
        scaled *= scales[:, None]
        hessian = scaled.T @ scaled + np.eye(len(weights))
        return np.linalg.solve(hessian, (scales * slack[support]) @ scaled - weights)

    weights = _minimize_with_backtracking(loss, newton_step, signed_features.shape[1])
    return weights[:-1], weights[-1]


def _minimize_with_backtracking(
    loss_fn: Callable[[np.ndarray], float],
    step_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Minimize the loss from zero weights using backtracking line search.

    Steps are halved while they increase the loss. Stops once a step improves it by less than 0.1%.
    """
    weights = np.zeros(size)
    while True:
        previous_loss = loss_fn(weights)
        step = step_fn(weights)
        while loss_fn(weights + step) > previous_loss:
            step /= 2
        weights += step
        if not loss_fn(weights) < 0.999 * previous_loss:
            return weights
