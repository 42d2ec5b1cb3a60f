"""Aggregate noisy labelling-function votes into soft labels and fit a linear model to them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Prior pseudo-counts for each labelling function's accuracy: 8 correct votes and 2 incorrect.
_PRIOR_RIGHT, _PRIOR_WRONG = 8.0, 2.0

_TOLERANCE = 1e-7
_STEP_PRECISION = 0.05
_MAX_EM_STEPS = 500
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LabelModel:
    """Models the accuracy of each labelling function. Votes are 1 (yes), -1 (no) or 0 (abstain)."""

    prevalence: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on vote patterns (one per row) and their counts.

        No ground truth is needed: accuracy is inferred from agreement between overlapping
        labelling functions.
        """
        model = cls(
            0.5, np.full(votes.shape[1], _PRIOR_RIGHT / (_PRIOR_RIGHT + _PRIOR_WRONG))
        )
        total_votes = counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
        for _ in range(_MAX_EM_STEPS):
            positives = counts * model.posterior(votes)
            correct_votes = (
                positives @ (votes > 0)
                + (counts - positives) @ (votes < 0)
                + _PRIOR_RIGHT
            )
            prev_model = model
            model = cls(
                (positives.sum() + 1) / (counts.sum() + 2), correct_votes / total_votes
            )
            if np.abs(model.accuracies - prev_model.accuracies).max() < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        return sigmoid(_logit(self.prevalence) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class SparseMatrix:
    """A row-ordered sparse matrix in COO format, with left and right vector multiplication."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer to ``__rmatmul__`` for ``vector @ matrix``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_logistic(
    features: np.ndarray | SparseMatrix, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft labels. Return the weights, bias last.

    Minimises cross-entropy with Newton steps solved by conjugate gradient, so the Hessian is
    never formed.
    """
    weights = np.zeros(features.shape[1] + 1)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1] + params[-1]

    def backpropagate(logit_grads: np.ndarray, params: np.ndarray) -> np.ndarray:
        return np.append(logit_grads @ features, logit_grads.sum()) + ridge * params

    def compute_loss(params: np.ndarray) -> float:
        logits = compute_logits(params)
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * params @ params
        )

    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(compute_logits(weights))
        gradient, variances = backpropagate(probs - targets, weights), probs * (
            1 - probs
        )
        step = _solve_conjugate_gradient(
            lambda v: backpropagate(variances * compute_logits(v), v), gradient
        )
        if gradient @ step < _TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    residual_sq = rhs @ rhs
    tolerance = _STEP_PRECISION**2 * residual_sq
    while residual_sq > tolerance:
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = residual @ residual
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
