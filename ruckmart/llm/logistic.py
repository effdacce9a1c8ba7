"""Logistic regression on a bounded sample of sparse rows, with calibrated probabilities."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ruckmart.llm.arrays import lengths_to_offsets, find_runs

_FOLDS = 3
_TOLERANCE = 1e-4
_CHUNK_ELEMENTS = 1 << 19


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix that stores row `lengths` and the concatenated `features` and `values` of all rows."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, parts: list["SparseRows"]) -> "SparseRows":
        return cls(
            *map(
                np.concatenate,
                zip(*((part.lengths, part.features, part.values) for part in parts)),
            )
        )

    def pieces(self) -> list[tuple[slice, "SparseRows"]]:
        """Split into (row slice, view) chunks of consecutive rows, to limit memory use during multiplication."""
        offsets = lengths_to_offsets(self.lengths)
        chunks = []
        for start, count in zip(*find_runs(offsets[:-1] // _CHUNK_ELEMENTS)):
            rows = slice(start, start + count)
            elements = slice(offsets[start], offsets[start + count])
            chunks.append(
                (
                    rows,
                    SparseRows(
                        self.lengths[rows],
                        self.features[elements],
                        self.values[elements],
                    ),
                )
            )
        return chunks

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        products = (
            weights.astype(np.float32, copy=False).take(self.features) * self.values
        )
        sums[non_empty] = np.add.reduceat(
            products, lengths_to_offsets(self.lengths)[:-1][non_empty]
        )
        return sums

    def transposed_times(self, factors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.features, np.repeat(factors, self.lengths) * self.values, width
        )


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def margins(self, rows: SparseRows) -> np.ndarray:
        return rows.times(self.weights) + self.intercept

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self.margins(rows))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Minimize `objective`, which returns (loss, gradient), using L-BFGS with backtracking line search.

    Starts from zero and stops when the relative improvement in loss is at most `_TOLERANCE`.
    """
    params = np.zeros(num_params)
    history = deque(maxlen=6)
    loss, gradient = objective(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(params + direction))[0] > loss and np.abs(
            direction
        ).max() > 1e-9:
            direction /= 2
        params += direction
        if loss - trial[0] <= _TOLERANCE * loss:
            return params
        if direction @ (grad_diff := trial[1] - gradient) > 0:
            history.append((direction, grad_diff))
        loss, gradient = trial


def fit_logistic(
    rows: SparseRows,
    targets: np.ndarray,
    is_train: np.ndarray,
    width: int,
    penalty: float,
) -> LinearModel:
    """Minimize the summed log loss of the training rows, plus `penalty` times half the weights' squared L2 norm."""
    chunks = rows.pieces()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = (
            np.concatenate([chunk.times(weights) for _, chunk in chunks]) + params[-1]
        )
        errors = (sigmoid(margins) - targets) * is_train
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ) @ is_train + penalty * weights @ weights / 2
        gradient = sum(
            (chunk.transposed_times(errors[idx], width) for idx, chunk in chunks),
            penalty * weights,
        )
        return loss, np.append(gradient, errors.sum())

    params = _minimize(objective, width + 1)
    return LinearModel(params[:-1], float(params[-1]))


def fit_calibrated(
    rows: SparseRows, is_positive: np.ndarray, width: int, penalty: float
) -> LinearModel:
    """Average three cross-validation models and calibrate the result with Platt scaling on out-of-fold margins.

    If either class has fewer than three rows, nothing can be held out, and the model predicts the smoothed positive
    rate for every row.
    """
    positives = int(is_positive.sum())
    negatives = int((~is_positive).sum())
    if min(positives, negatives) < _FOLDS:
        return LinearModel(
            np.zeros(width, np.float32),
            float(np.log((positives + 1) / (negatives + 1))),
        )
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % _FOLDS
    )
    models, oof_margins = [], np.zeros(len(folds))
    for fold in range(_FOLDS):
        models.append(fit_logistic(rows, is_positive, folds != fold, width, penalty))
        margins = np.concatenate(
            [models[-1].margins(chunk) for _, chunk in rows.pieces()]
        )
        oof_margins[folds == fold] = margins[folds == fold]
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    calibration_rows = SparseRows(
        np.ones_like(folds), np.zeros_like(folds), oof_margins
    )
    calibrator = fit_logistic(
        calibration_rows, targets, np.ones(len(folds), bool), width=1, penalty=0
    )
    weights = calibrator.weights[0] * np.mean(
        [model.weights for model in models], axis=0
    )
    intercept = (
        calibrator.weights[0] * np.mean([model.intercept for model in models])
        + calibrator.intercept
    )
    return LinearModel(weights.astype(np.float32), float(intercept))
