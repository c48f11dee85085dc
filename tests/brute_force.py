"""Brute-force reference implementations of the metrics and model fits, written directly from their definitions."""

import numpy as np


def roc_auc(labels, scores) -> float | None:
    """Return the fraction of (positive, negative) pairs in which the positive scores higher. Ties count as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def average_precision(labels, scores) -> float | None:
    """Return the mean precision, using each positive example's score as the threshold."""
    labels, scores = np.asarray(labels, bool), np.asarray(scores)
    return (
        float(
            np.mean(
                [labels[scores >= threshold].mean() for threshold in scores[labels]]
            )
        )
        if labels.any()
        else None
    )


def isotonic(scores, labels, query_scores) -> np.ndarray:
    """Fit a least-squares isotonic regression with the max-min formula and interpolate it at ``query_scores``."""
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    sums = np.concatenate([[0], np.bincount(inverse_indices, labels).cumsum()])
    counts = np.concatenate([[0], np.bincount(inverse_indices).cumsum()])
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(query_scores, unique_scores, fitted)


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give both classes the same total weight."""
    return len(labels) / (2 * np.bincount(labels))[labels]


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> float:
    """Return class-balanced log loss plus an L2 penalty. The last feature is 1, for the unpenalised intercept."""
    margin = features @ parameters
    return (
        balanced_weights(labels) @ (np.logaddexp(0, margin) - labels * margin)
        + (parameters[:-1] ** 2).sum() / 2
    )


def logistic_minimiser(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Find the parameters that minimise :func:`logistic_objective` using Newton's method."""
    weights = balanced_weights(labels)
    parameters = np.zeros(features.shape[1])
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.0])
    for _ in range(25):
        probability = 1 / (1 + np.exp(-features @ parameters))
        gradient = (
            features.T @ (weights * (probability - labels)) + penalty @ parameters
        )
        hessian = (
            features.T * (weights * probability * (1 - probability))
        ) @ features + penalty
        parameters -= np.linalg.solve(hessian, gradient)
    return parameters
