"""Brute-force reference implementations used to verify the distributed metrics and models."""

import math
from itertools import combinations

import numpy as np


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return np.mean((differences > 0) + (differences == 0) / 2)


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def errors_and_cost(labels, predictions):
    """Return the false negative count, the false positive count and their total cost."""
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    false_negatives = np.sum((labels == 1) & ~predictions)
    false_positives = np.sum((labels == 0) & predictions)
    return false_negatives, false_positives, 10 * false_negatives + false_positives


def isotonic_regression(labels, scores, query_scores):
    """Fit an isotonic regression with the max-min formula and interpolate it at ``query_scores``.

    Each fitted value is the maximum, over interval starts, of the minimum mean label over interval ends.
    """
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    cum_positives, cum_counts = (
        np.append(0, np.bincount(score_indices, weights).cumsum())
        for weights in (labels, None)
    )
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(query_scores, unique_scores, fitted)


def reconstruction_error(bundle, unscaled):
    scaled = activations = (unscaled - [feature.mean for feature in bundle.inputs]) / [
        feature.scale for feature in bundle.inputs
    ]
    for layer in bundle.layers:
        activations = activations @ np.transpose(layer["weights"]) + layer["biases"]
        activations = (
            activations.clip(0) if layer["activation"] == "relu" else activations
        )
    return np.mean((activations - scaled) ** 2, axis=-1)


def shapley_values(bundle, unscaled):
    """Compute each feature's exact Shapley value by summing over all coalitions of the other features."""
    n_features = len(unscaled)
    coalitions = [
        frozenset(coalition)
        for size in range(n_features + 1)
        for coalition in combinations(range(n_features), size)
    ]
    masks = np.array(
        [[[i in coalition for i in range(n_features)]] for coalition in coalitions]
    )
    payoffs = dict(
        zip(
            coalitions,
            reconstruction_error(
                bundle, np.where(masks, unscaled, bundle.background)
            ).mean(axis=1),
        )
    )
    return np.array(
        [
            sum(
                (payoffs[coalition | {i}] - payoffs[coalition])
                / (n_features * math.comb(n_features - 1, len(coalition)))
                for coalition in coalitions
                if i not in coalition
            )
            for i in range(n_features)
        ]
    )


def fit_logistic_regression(features, labels, weights):
    """Return the intercept and coefficients minimising weighted log loss plus half the coefficients' squared norm."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ params))
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities)) @ design
            + penalty
        )
        params -= np.linalg.solve(
            hessian, design.T @ (weights * (probabilities - labels)) + penalty @ params
        )
    return params[0], params[1:]
