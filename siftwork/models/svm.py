"""Cross-validation of a linear support vector classifier on hashed terms.

Fitting MLlib's ``LinearSVC`` fold by fold reads the data once per fold and iteration. Here one pass covers all
folds: each task accumulates the squared hinge loss and its gradient for every fold's model at once. The models
are otherwise independent, so no test fold leaks into its own model.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, lit, pmod, when

from siftwork.functions.text import hash_terms
from siftwork.sources.outputs import run_concurrently
from siftwork.sources.storage import checkpoint
from siftwork.sources.tables import create_small_dataframe

_MIN_ROWS_PER_TASK = 25_000
_LBFGS_HISTORY_SIZE = 6


class _FoldStats(NamedTuple):
    """Training loss, test counts and gradient of one fold's model from a single pass."""

    loss: float
    n_test: int
    n_correct: int
    gradient: np.ndarray


def _accumulate_batch(
    totals: np.ndarray, batch: pa.RecordBatch, weights: np.ndarray
) -> None:
    """Accumulate a batch of examples into ``totals``, which has one row of ``_FoldStats`` fields per fold."""
    features = batch["features"].flatten().to_numpy().astype(np.intp)
    lengths = batch["features"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    sign = batch["sign"].to_numpy()
    folds = batch["fold"].to_numpy()
    for fold, fold_weights in enumerate(weights):
        decision = np.add.reduceat(fold_weights[features], offsets, dtype=np.float64)
        is_test = folds == fold
        hinge_loss = np.where(is_test, 0.0, np.maximum(0.0, 1 - sign * decision))
        is_correct = (decision > 0) == (sign > 0)
        totals[fold, :3] += (
            np.square(hinge_loss).sum(),
            is_test.sum(),
            (is_correct & is_test).sum(),
        )
        totals[fold, 3:] += np.bincount(
            features, np.repeat(-2 * sign * hinge_loss, lengths), len(fold_weights)
        )


def _evaluate_folds(examples_df: DataFrame, weights: np.ndarray) -> list[_FoldStats]:
    """Evaluate each fold's weights. Tasks emit partial sums for their non-zero fields, which Spark aggregates."""
    broadcast_weights = examples_df.sparkSession.sparkContext.broadcast(
        weights.astype(np.float32)
    )
    shape = (weights.shape[0], weights.shape[1] + 3)
    fold_cols = [f"fold_{fold}" for fold in range(len(weights))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            _accumulate_batch(totals, batch, broadcast_weights.value)
        nonzero_fields = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_fields, *totals[:, nonzero_fields]], ["field", *fold_cols]
        )

    partial_df = examples_df.mapInArrow(
        aggregate_partition,
        ", ".join(["field bigint", *(f"{name} double" for name in fold_cols)]),
    )
    fields, *sums = (
        column.to_numpy()
        for column in partial_df.groupBy("field").sum(*fold_cols).toArrow().columns
    )
    broadcast_weights.destroy()
    fold_totals = np.zeros(shape)
    fold_totals[:, fields] = sums
    return [
        _FoldStats(row[0], int(row[1]), int(row[2]), row[3:]) for row in fold_totals
    ]


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return (left * right).sum()


class _FoldOptimiser:
    """Preconditioned L-BFGS optimiser for one fold's weights. Each pass evaluates its ``trial`` weights."""

    def __init__(
        self,
        initial_stats: _FoldStats,
        curvature: np.ndarray,
        penalty: float,
        tolerance: float,
    ):
        self.curvature = curvature
        self.penalty = penalty
        self.tolerance = tolerance
        self.best = initial_stats
        self.objective = initial_stats.loss
        self.gradient = initial_stats.gradient
        self.weights = np.zeros_like(curvature)
        self.history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        self._aim()

    @property
    def trial(self) -> np.ndarray:
        return self.weights + self.move

    def learn(self, trial_stats: _FoldStats) -> None:
        """Accept the trial weights if they lower the objective; otherwise backtrack by quadratic interpolation."""
        trial = self.trial
        objective = trial_stats.loss + self.penalty / 2 * _dot(trial, trial)
        if objective >= self.objective:
            descent = -_dot(self.gradient, self.move)
            self.move *= descent / (2 * (objective - self.objective + descent))
            return
        gradient = trial_stats.gradient + self.penalty * trial
        self.history.append((self.move, gradient - self.gradient))
        self.weights, self.best, self.objective, self.gradient = (
            trial,
            trial_stats,
            objective,
            gradient,
        )
        self._aim()

    def _aim(self) -> None:
        """Compute the next step with the two-loop recursion (Nocedal, 1980) and check for convergence."""
        direction, alphas = -self.gradient, []
        for step, grad_delta in reversed(self.history):
            alphas.append(_dot(step, direction) / _dot(step, grad_delta))
            direction -= alphas[-1] * grad_delta
        direction /= self.curvature
        if self.history:
            step, grad_delta = self.history[-1]
            direction *= _dot(step, grad_delta) / _dot(
                grad_delta, grad_delta / self.curvature
            )
        for (step, grad_delta), alpha in zip(self.history, reversed(alphas)):
            direction += (
                alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
            ) * step
        self.move = direction
        self.has_converged = (
            -_dot(self.gradient, direction) / 2 <= self.tolerance * self.objective
        )


def _train(
    examples_df: DataFrame,
    shape: tuple[int, int],
    penalty: float,
    tolerance: float,
    max_passes: int,
) -> list[_FoldStats]:
    """Train one model per fold and return the statistics of each fold's best weights."""
    initial_stats, all_negative_stats = run_concurrently(
        examples_df.sparkSession,
        lambda: _evaluate_folds(examples_df, np.zeros(shape)),
        lambda: _evaluate_folds(
            examples_df.withColumn("sign", lit(-1.0)), np.zeros(shape)
        ),
    )
    # For binary features, the gradient at zero with every example negative is the Hessian's diagonal.
    models = [
        _FoldOptimiser(stats, negative_stats.gradient + penalty, penalty, tolerance)
        for stats, negative_stats in zip(initial_stats, all_negative_stats)
    ]
    for _ in range(max_passes):
        if all(model.has_converged for model in models):
            break
        for model, trial_stats in zip(
            models,
            _evaluate_folds(examples_df, np.stack([model.trial for model in models])),
        ):
            if not model.has_converged:
                model.learn(trial_stats)
    if not all(model.has_converged for model in models):
        raise RuntimeError(f"The classifiers did not converge in {max_passes} passes")
    return [model.best for model in models]


def cross_validate(
    df: DataFrame,
    terms_col: str,
    is_positive: Column,
    fold_key: str,
    n_folds: int,
    n_features: int = 1 << 16,
    penalty: float = 50.0,
    tolerance: float = 2e-4,
    max_passes: int = 200,
) -> DataFrame:
    """Return ``n_train``, ``n_test``, ``n_correct`` and ``accuracy`` for each non-empty ``fold``.

    A row's fold is ``fold_key`` modulo ``n_folds``. The objective is the summed loss plus ``penalty`` times half the
    squared L2 norm of the weights. Training stops when the next step's predicted relative improvement is within
    ``tolerance``, and raises ``RuntimeError`` if that takes more than ``max_passes``.
    """
    spark = df.sparkSession
    examples_df = checkpoint(
        df.select(
            pmod(fold_key, lit(n_folds)).cast("int").alias("fold"),
            when(is_positive, 1.0).otherwise(-1.0).alias("sign"),
            # Append a constant bias feature, whose weight is the intercept.
            array_append(hash_terms(terms_col, n_features), n_features).alias(
                "features"
            ),
        )
    )
    n_rows = examples_df.count()
    n_tasks = min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    shape = (n_folds, n_features + 1)
    results = (
        _train(examples_df.coalesce(n_tasks), shape, penalty, tolerance, max_passes)
        if n_rows
        else []
    )
    rows = [
        (
            fold,
            n_rows - result.n_test,
            result.n_test,
            result.n_correct,
            result.n_correct / result.n_test,
        )
        for fold, result in enumerate(results)
        if result.n_test
    ]
    return create_small_dataframe(
        spark,
        rows,
        "fold int, n_train bigint, n_test bigint, n_correct bigint, accuracy double",
    )
