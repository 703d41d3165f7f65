"""Calibrated logistic regression on a sample that fits in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FOLDS = 4
_CALIBRATION_PENALTY = 1e-3
_MAX_STEPS = 30
_LEAST_STEP = 0.01


class TrainingSet(NamedTuple):
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> TrainingSet:
        return TrainingSet(*(column[mask] for column in self))

    def plus(self, other: TrainingSet) -> TrainingSet:
        return TrainingSet(*map(np.concatenate, zip(self, other, strict=True)))


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Compute log odds, summing per row so a document's result doesn't depend on its batch."""
        return (features * self.weights).sum(axis=1, dtype=np.float64) + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit(examples: TrainingSet, penalty: float) -> LinearModel:
    """Minimize the weighted log loss by Newton's method, with an L2 ``penalty`` on the weights."""
    features, labels, weights = examples
    design = np.column_stack([features, np.ones(len(labels), features.dtype)])
    penalties = np.append(np.full(features.shape[1], penalty), 1e-3)
    coefs = np.zeros(design.shape[1], design.dtype)

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate.astype(design.dtype)
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalties @ candidate**2 / 2
        )

    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - labels)).astype(design.dtype)
        weighted_std = np.sqrt(weights * probs * (1 - probs), dtype=design.dtype)
        scaled = design * weighted_std[:, None]
        hessian = scaled.T @ scaled + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient + penalties * coefs)
        while np.abs(step).max() >= _LEAST_STEP and loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < _LEAST_STEP:
            break
    return LinearModel(coefs[:-1], float(coefs[-1]))


def fit_calibrated(
    labelled: TrainingSet, pseudo_labelled: TrainingSet, penalty: float
) -> LinearModel:
    """Fit on true labels and pseudo-labels, then calibrate the log odds on true labels only.

    Calibration uses out-of-fold predictions and the smoothed targets from Platt,
    "Probabilistic Outputs for Support Vector Machines" (1999). A feature view with no predictive
    power on the held-out folds falls back to the class prior.
    """
    labels = labelled.labels
    folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    oof_log_odds = np.zeros(len(labels))
    for fold in range(FOLDS):
        model = fit(labelled.where(folds != fold).plus(pseudo_labelled), penalty)
        oof_log_odds[folds == fold] = model.log_odds(labelled.features[folds == fold])
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    calibrator = fit(
        TrainingSet(oof_log_odds[:, None], targets, labelled.weights),
        _CALIBRATION_PENALTY,
    )
    model = fit(labelled.plus(pseudo_labelled), penalty)
    slope = float(calibrator.weights[0])
    if slope <= 0:
        return LinearModel(
            0 * model.weights, float(np.log(num_positive / num_negative))
        )
    return LinearModel(slope * model.weights, slope * model.bias + calibrator.bias)
