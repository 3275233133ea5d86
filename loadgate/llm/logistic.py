"""Logistic regression for calibrating models on small, bounded samples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP weights by damped Newton steps, under a unit normal prior with mean ``prior``."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - targets * logits
        return log_loss.sum() + ((weights - prior) ** 2).sum() / 2

    weights = prior
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + weights - prior
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    return weights
