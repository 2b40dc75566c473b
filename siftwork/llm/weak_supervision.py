"""A weak supervision label model and classifier, fitted on vote pattern counts.

The counts are sufficient statistics, so both models can be fitted on a full corpus from a fixed-size table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudo-count given to the priors, so that they dominate only when the corpus provides little evidence.
_PRIOR_WEIGHT = 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """Models labelling functions as conditionally independent given the true label (Dawid and Skene, 1979).

    ``share`` is the positive class prior. ``recalls`` and ``false_rates`` hold each labelling function's true positive
    and false positive rates.
    """

    share: float
    recalls: np.ndarray
    false_rates: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the intercept (the log-odds when all labelling functions abstain), followed by each vote's weight."""
        abstain_log_ratios = np.log((1 - self.recalls) / (1 - self.false_rates))
        intercept = np.log(self.share / (1 - self.share)) + abstain_log_ratios.sum()
        return np.append(
            intercept, np.log(self.recalls / self.false_rates) - abstain_log_ratios
        )

    def labels(self, votes: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of votes, or its known label where that is not NaN."""
        weights = self.weights()
        return np.where(
            np.isnan(known_labels),
            _sigmoid(weights[0] + votes @ weights[1:]),
            known_labels,
        )


def estimate_reliabilities(
    prior: LabelModel, votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation from ``prior``. A labelling function's weight may reach zero but not change sign."""
    model = prior
    polarities = np.sign(prior.recalls - prior.false_rates)
    for _ in range(_MAX_ITERATIONS):
        positives = counts * model.labels(votes, known_labels)
        recalls, false_rates = (
            (class_counts @ votes + _PRIOR_WEIGHT * prior_rates)
            / (class_counts.sum() + _PRIOR_WEIGHT)
            for class_counts, prior_rates in (
                (positives, prior.recalls),
                (counts - positives, prior.false_rates),
            )
        )
        share = (positives.sum() + _PRIOR_WEIGHT * prior.share) / (
            counts.sum() + _PRIOR_WEIGHT
        )
        recalls = np.where(
            np.sign(recalls - false_rates) == polarities, recalls, false_rates
        )
        previous_model = model
        model = LabelModel(share, recalls, false_rates)
        if np.abs(model.weights() - previous_model.weights()).max() < _TOLERANCE:
            break
    return model


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the intercept and weights of a logistic regression on soft labels, with L2 shrinkage toward ``prior``."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = prior

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + ((coefficients - prior) ** 2).sum() / 2
        )

    for _ in range(_MAX_ITERATIONS):
        probabilities = _sigmoid(design @ weights)
        hessian = (
            design.T * counts * probabilities * (1 - probabilities)
        ) @ design + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, design.T @ (counts * (probabilities - labels)) + weights - prior
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
