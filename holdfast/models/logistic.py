"""L2-regularised logistic regression using Newton's method.

Passes over the data dominate the cost, and the model has few features. Aggregating the Hessian with
the gradient converges in about six passes, versus ninety for L-BFGS on these correlated inputs, and
several regularisation strengths share the same passes. Very wide models, where the Hessian would
cost more than the extra passes, use Spark ML's sparse L-BFGS to reach the same optimum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from holdfast.models.batches import (
    log_loss,
    pack_batches,
    sigmoid,
    sum_batches,
    unpack_batches,
)
from holdfast.models.examples import Examples, dense_inputs, sparse_vector
from holdfast.models.model import Model
from holdfast.schema import LABEL

# Stop once a step's predicted improvement is at most this fraction of the objective.
TOLERANCE = 1e-7
# Per-row work is so cheap that startup overhead would dominate smaller tasks.
MIN_ROWS_PER_TASK = 20_000
MAX_NEWTON_SLOTS = 400


class _NewtonSolver:
    """Solver state for one C. `trial` holds the next coefficients to evaluate, intercept last."""

    def __init__(self, c: float, num_slots: int) -> None:
        self.c = c
        self.penalised = np.append(np.ones(num_slots), 0)
        self.best = self.trial = np.zeros(num_slots + 1)
        self.objective = np.inf
        self.done = False

    def advance(self, stats: np.ndarray) -> None:
        """Take a Newton step from the trial point, or backtrack halfway if the objective rose."""
        num_coefs = len(self.trial)
        loss, gradient, hessian = np.split(self.c * stats, [1, 1 + num_coefs])
        objective = loss[0] + self.penalised @ self.trial**2 / 2
        if objective > self.objective * (1 + TOLERANCE):
            self.trial = (self.best + self.trial) / 2
            return
        gradient = gradient + self.penalised * self.trial
        step = np.linalg.solve(
            hessian.reshape(num_coefs, num_coefs) + np.diag(self.penalised), gradient
        )
        self.best, self.objective, self.trial = self.trial, objective, self.trial - step
        self.done = gradient @ step / 2 <= TOLERANCE * objective


def _compute_loss_and_derivatives(
    packed_df: DataFrame, coef_vectors: list[np.ndarray]
) -> np.ndarray:
    """Return one row per coefficient vector with the weighted log loss, gradient and Hessian."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        features = dense_inputs(batch, len(coef_vectors[0]) - 1)
        labels = batch[LABEL].to_numpy()
        weights = batch["weight"].to_numpy()
        stats = []
        for coefs in coef_vectors:
            margin = features @ coefs
            p = sigmoid(margin)
            scaled = features * np.sqrt(weights * p * (1 - p))[:, None]
            stats += [
                weights @ log_loss(margin, labels),
                (weights * (p - labels)) @ features,
            ]
            stats.append((scaled.T @ scaled).ravel())
        return np.hstack(stats)

    totals = sum_batches(
        packed_df, lambda packed: sum(map(compute_batch_stats, unpack_batches(packed)))
    )
    return totals.reshape(len(coef_vectors), -1)


def _fit_newton(
    examples: Examples, cs: Sequence[float], max_iterations: int
) -> list[np.ndarray]:
    solvers = [_NewtonSolver(c, len(examples.encoding.slots)) for c in cs]
    packed_df = pack_batches(
        examples.rows.coalesce(math.ceil(examples.size / MIN_ROWS_PER_TASK))
    )
    for _ in range(max_iterations):
        active = [solver for solver in solvers if not solver.done]
        if not active:
            break
        for solver, stats in zip(
            active,
            _compute_loss_and_derivatives(
                packed_df, [solver.trial for solver in active]
            ),
        ):
            solver.advance(stats)
    return [solver.trial for solver in solvers]


def _fit_quasi_newton(
    examples: Examples, cs: Sequence[float], max_iterations: int
) -> list[np.ndarray]:
    features_df = examples.rows.withColumn("features", sparse_vector(examples.encoding))
    total_weight = features_df.selectExpr("sum(weight)").first()[0]
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=max_iterations,
        standardization=False,
        tol=1e-9,
    )
    models = (
        estimator.fit(features_df, {estimator.regParam: 1 / (c * total_weight)})
        for c in cs
    )
    return [
        np.append(model.coefficients.toArray(), model.intercept) for model in models
    ]


def fit_logistic(
    examples: Examples, cs: Sequence[float], max_iterations: int
) -> list[Model]:
    """Fit one model per C, minimising ||w||^2 / 2 plus C times the weighted sum of log loss."""
    slots = examples.encoding.slots
    solve = _fit_newton if len(slots) <= MAX_NEWTON_SLOTS else _fit_quasi_newton
    return [
        Model(
            "logistic_regression",
            float(coefs[-1]),
            tuple(slot._replace(weight=float(w)) for slot, w in zip(slots, coefs)),
        )
        for coefs in solve(examples, cs, max_iterations)
    ]
