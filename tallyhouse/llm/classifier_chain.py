"""Logistic regression classifier chain (Read et al., 2011) over a small sparse matrix."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 12
_CELLS_PER_BATCH = 2**18


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def _sum_by(
        self, out_idx: np.ndarray, size: int, in_idx: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros(size)
        for start in range(0, len(self.values), _CELLS_PER_BATCH):
            batch = slice(start, start + _CELLS_PER_BATCH)
            totals += np.bincount(
                out_idx[batch], self.values[batch] * vector.take(in_idx[batch]), size
            )
        return totals

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return self._sum_by(self.rows, self.shape[0], self.columns, weights)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the column sums, weighted by ``row_weights``."""
        return self._sum_by(self.columns, self.shape[1], self.rows, row_weights)

    def only(self, row_mask: np.ndarray, column_mask: np.ndarray) -> SparseMatrix:
        """Return a matrix of the same shape with only the entries selected by both masks."""
        mask = row_mask[self.rows] & column_mask[self.columns]
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logits(
    weights: np.ndarray, features: SparseMatrix, prev_probs: np.ndarray
) -> np.ndarray:
    """Compute logits. ``weights`` is ordered as features, preceding categories, intercept."""
    n_features = features.shape[1]
    return (
        features.times(weights[:n_features])
        + prev_probs @ weights[n_features:-1]
        + weights[-1]
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], scale: np.ndarray
) -> np.ndarray:
    """Minimize with L-BFGS starting at zero. ``scale`` estimates the inverse Hessian diagonal."""
    weights = np.zeros(len(scale))
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        if history:
            weight_delta, grad_delta = history[-1]
            step *= weight_delta @ grad_delta / (grad_delta @ (scale * grad_delta))
        for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += weight_delta * (
                alpha - grad_delta @ step / (weight_delta @ grad_delta)
            )
        if -gradient @ step < 1e-5 * (loss + 1):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _fit_logistic_regression(
    features: SparseMatrix,
    prev_probs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on the rows selected by ``train_mask``.

    One negative pseudo-observation without features makes a model with no training data predict
    the negative class.
    """
    targets = np.where(train_mask, labels, 0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _logits(weights, features, prev_probs)
        errors = (_sigmoid(logits) - targets) * train_mask
        loss = (np.logaddexp(0, logits) - targets * logits) @ train_mask + np.logaddexp(
            0, weights[-1]
        )
        intercept_grad = errors.sum() + _sigmoid(weights[-1])
        gradient = np.concatenate(
            [features.column_sums(errors), errors @ prev_probs, [intercept_grad]]
        )
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    feature_sums = np.concatenate(
        [features.column_sums(train_mask), train_mask @ prev_probs, [train_mask.sum()]]
    )
    return _minimize(objective, 1 / (penalty + feature_sums / 50))


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, each using the features and all preceding probabilities."""

    links: list[np.ndarray]

    def predict(self, features: SparseMatrix) -> np.ndarray:
        """Return the probability of each category for each row of ``features``."""
        probabilities = np.zeros((features.shape[0], len(self.links)))
        for category, weights in enumerate(self.links):
            probabilities[:, category] = _sigmoid(
                _logits(weights, features, probabilities[:, :category])
            )
        return probabilities

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        labels: np.ndarray,
        folds: np.ndarray,
        feature_masks: np.ndarray,
        penalty: float,
    ) -> ClassifierChain:
        """Train on ``labels``, which has one column per category and NaN for unknown labels.

        Later models train on out-of-fold probabilities, so their weights reflect how well those
        predictions generalize to unseen texts. ``feature_masks[category, fold]`` marks the features
        selected with that fold held out; the last entry marks those selected on all rows.
        """
        oof_probs = np.zeros(labels.shape)
        model_weights = []

        def fit_category(category: int, held_out_fold: int) -> np.ndarray:
            train_mask = ~np.isnan(labels[:, category]) & (folds != held_out_fold)
            x_train = features.only(train_mask, feature_masks[category, held_out_fold])
            return _fit_logistic_regression(
                x_train,
                oof_probs[:, :category],
                labels[:, category],
                train_mask,
                penalty,
            )

        fold_count = feature_masks.shape[1] - 1
        for category in range(labels.shape[1]):
            model_weights.append(fit_category(category, fold_count))
            for fold in range(fold_count if category + 1 < labels.shape[1] else 0):
                logits = _logits(
                    fit_category(category, fold), features, oof_probs[:, :category]
                )
                oof_probs[folds == fold, category] = _sigmoid(logits[folds == fold])
        return cls(model_weights)
