"""Logistic regression on a bounded sample of sparse examples, shared by the classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import list_offsets

_SAMPLE_BUCKETS_PER_DOUBLING = 256
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10


class CSRMatrix(NamedTuple):
    """A compressed sparse row matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights[self.columns] * self.values, self.bounds)


class LinearModel(NamedTuple):
    """A logistic regression model with one weight per feature and a bias."""

    weights: np.ndarray
    bias: float

    def probabilities(self, matrix: CSRMatrix) -> np.ndarray:
        return sigmoid(matrix.times(self.weights) + self.bias)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``offsets``, which must span the whole array."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def lot(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic sampling bucket.

    Bucket sizes grow geometrically, so the lowest buckets give a small sample of a table of any size.
    """
    return F.floor(
        F.log2(F.shiftrightunsigned(F.xxhash64(*columns), 2) + 1)
        * _SAMPLE_BUCKETS_PER_DOUBLING
    )


def find_sample_cutoff(df: DataFrame, budget: int) -> int:
    """Return the highest sampling bucket (``lot``) whose cumulative ``size`` is within the budget, or -1 if none is."""
    totals = df.groupBy("lot").agg(F.sum("size").alias("size")).toArrow()
    sizes = np.bincount(totals["lot"].to_numpy(), totals["size"].to_numpy())
    return int(np.searchsorted(np.cumsum(sizes), budget, side="right")) - 1


def collect_examples(examples: DataFrame) -> tuple[CSRMatrix, np.ndarray]:
    """Collect a bounded sample's ``columns``, ``values`` and ``target``, in an order independent of partitioning."""
    table = (
        examples.withColumn("order", F.xxhash64("columns", "values", "target"))
        .toArrow()
        .sort_by("order")
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    matrix = CSRMatrix(
        list_offsets(columns),
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    return matrix, table["target"].to_numpy()


def fit_logistic(
    matrix: CSRMatrix, targets: np.ndarray, features: int, penalty: float, prior: float
) -> LinearModel:
    """Fit logistic regression to targets in [0, 1], minimising log loss plus the L2 term ``penalty / 2 * ||w||^2``.

    One pseudo-example with no features and the target ``prior`` is appended. It keeps the bias finite when all targets
    are equal, and makes the model predict ``prior`` when there is no training data.
    """
    matrix, targets = matrix._replace(
        bounds=np.append(matrix.bounds, matrix.bounds[-1])
    ), np.append(targets, prior)
    row_lengths = np.diff(matrix.bounds)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = matrix.times(weights) + params[-1]
        errors = sigmoid(logits) - targets
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )
        grad = (
            np.bincount(
                matrix.columns, np.repeat(errors, row_lengths) * matrix.values, features
            )
            + penalty * weights
        )
        return loss, np.append(grad, errors.sum())

    params = _minimise_lbfgs(loss_and_grad, np.zeros(features + 1))
    return LinearModel(params[:-1], float(params[-1]))


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search, until the loss converges."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = loss_and_grad(params)
    while True:
        step = -_lbfgs_direction(grad, history)
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
