"""Weak supervision: train a classifier from labeling function votes, without ground truth.

The label model and the classifier are both fitted on counts of distinct vote patterns, so the input
size depends on the number of labeling functions rather than on the corpus size (Ratner et al.,
"Data programming", 2016).
"""

from dataclasses import dataclass

import numpy as np

# Strength of each prior, as a pseudo-count of observed spans.
_PRIOR_WEIGHT = 20.0
_PRIOR_POSITIVE_RATE = 0.3
# Labeling functions beat chance but are imperfect, and a span with no votes is more likely negative.
_ACCURACY_BOUNDS = (0.55, 0.97)
_POSITIVE_RATE_BOUNDS = (0.2, 0.45)
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class VotePatterns:
    """Distinct candidate vote patterns, one per row of each array.

    `votes` holds -1, 0 or 1 per labeling function, `groups` is one-hot encoded, `traits` holds
    extra features that the labeling functions do not use, and `certain` flags known positives.
    """

    votes: np.ndarray
    groups: np.ndarray
    traits: np.ndarray
    certain: np.ndarray
    counts: np.ndarray


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _posterior(
    patterns: VotePatterns, accuracies: np.ndarray, positive_rates: np.ndarray
) -> np.ndarray:
    logits = patterns.votes @ _logit(accuracies) + patterns.groups @ _logit(
        positive_rates
    )
    return np.where(patterns.certain, 1.0, _sigmoid(logits))


def estimate_reliability(
    patterns: VotePatterns, prior_accuracies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeling function accuracies and group positive rates by expectation-maximisation.

    Assumes independent errors. `prior_accuracies` holds each labeling function's expected accuracy.
    """
    votes = patterns.votes
    groups = patterns.groups
    counts = patterns.counts
    accuracies = prior_accuracies
    positive_rates = np.full(groups.shape[1], _PRIOR_POSITIVE_RATE)
    while True:
        prev_params = np.concatenate([accuracies, positive_rates])
        positives = counts * _posterior(patterns, accuracies, positive_rates)
        correct = (
            positives @ (votes > 0)
            + (counts - positives) @ (votes < 0)
            + _PRIOR_WEIGHT * prior_accuracies
        )
        accuracies = np.clip(
            correct / (counts @ (votes != 0) + _PRIOR_WEIGHT), *_ACCURACY_BOUNDS
        )
        group_positives = positives @ groups + _PRIOR_WEIGHT * _PRIOR_POSITIVE_RATE
        positive_rates = np.clip(
            group_positives / (counts @ groups + _PRIOR_WEIGHT), *_POSITIVE_RATE_BOUNDS
        )
        if (
            np.abs(np.concatenate([accuracies, positive_rates]) - prev_params).max()
            < _TOLERANCE
        ):
            return accuracies, positive_rates


def train_classifier(
    patterns: VotePatterns,
    accuracies: np.ndarray,
    positive_rates: np.ndarray,
    steps: int = 200,
) -> np.ndarray:
    """Fit a logistic regression to the soft labels; return the votes, groups and traits weights.

    The weights are concatenated in that order. They are regularized towards the label model's
    weights, so span types that are absent from the corpus fall back to those.
    """
    features = np.hstack([patterns.votes, patterns.groups, patterns.traits])
    targets = _posterior(patterns, accuracies, positive_rates)
    prior = np.concatenate(
        [_logit(accuracies), _logit(positive_rates), np.zeros(patterns.traits.shape[1])]
    )
    # Unlike the exact Hessian in Newton's method, an upper bound makes every step reduce the loss.
    hessian_bound = (
        features.T * patterns.counts
    ) @ features / 4 + _PRIOR_WEIGHT * np.eye(len(prior))
    inv_hessian = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(steps):
        errors = patterns.counts * (_sigmoid(features @ weights) - targets)
        weights = weights - inv_hessian @ (
            errors @ features + _PRIOR_WEIGHT * (weights - prior)
        )
    return weights
