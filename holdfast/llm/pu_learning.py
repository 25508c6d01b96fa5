"""Logistic regression for positive-unlabelled (PU) learning.

Uses the non-negative risk estimator of Kiryo et al. (2017), with the class prior from best-bin
estimation (Garg et al., 2021).

Each example has `features`, a `trusted` flag and a `half` (0 or 1) that assigns it to a split. All
examples count as unlabelled, and trusted examples also count as positives. Each pass scans all
examples on the executors and returns only model-sized aggregates to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.models.batches import to_matrix, sigmoid, sum_batches

# Maps a feature matrix to a design matrix whose last column is the intercept (constant 1).
Design = Callable[[np.ndarray], np.ndarray]

PRIOR_RANGE = (0.01, 0.99)
_MAX_PASSES = 30
_TOLERANCE = 1e-5
_SCORE_BINS = 512
_CONFIDENCE_DELTA = 0.1


def estimate_prior(
    examples: DataFrame, design: Design, num_weights: int, ridge: float
) -> float:
    """Estimate the class prior, the fraction of all examples that are positive.

    A trusted-vs-rest classifier is fitted on one half and scores the held-out half. At a threshold
    that only positives exceed, the fraction of all examples above it equals the prior times the
    fraction of trusted examples above it. The estimate is reduced by half its error bound: an
    underestimate only scales scores down, while an overestimate treats negatives as positives.
    """
    train_df = examples.filter("half = 0")
    holdout_df = examples.filter("half = 1")
    n_train = train_df.count()
    if not n_train or holdout_df.filter("trusted").isEmpty():
        return PRIOR_RANGE[1]

    def trusted_vs_rest_objective(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pos_loss, neg_loss, unlabelled_loss = _sum_losses(train_df, design, weights)
        return (
            pos_loss + unlabelled_loss - neg_loss + _ridge_penalty(weights, ridge)
        ) / n_train, np.zeros_like(pos_loss)

    weights = _minimise(trusted_vs_rest_objective, num_weights)
    bins = sum_batches(holdout_df, partial(_score_histograms, design, weights)).reshape(
        2, -1
    )
    trusted_tail, overall_tail = np.cumsum(bins[:, ::-1], axis=1)
    error_bound = np.sqrt(
        math.log(4 / _CONFIDENCE_DELTA) / (2 * bins.sum(axis=1))
    ).sum()
    trusted_frac, overall_frac = (
        tail[trusted_tail > 0] / tail[-1] for tail in (trusted_tail, overall_tail)
    )
    best_bin = np.argmin((overall_frac + error_bound) / trusted_frac)
    return float(
        np.clip(
            overall_frac[best_bin] / trusted_frac[best_bin] / (1 + error_bound / 2),
            *PRIOR_RANGE,
        )
    )


def fit_non_negative(
    examples: DataFrame, design: Design, num_weights: int, ridge: float, prior: float
) -> np.ndarray:
    """Fit weights that minimise prior * R+(trusted) + max(0, R-(all) - prior * R-(trusted)).

    R+ and R- are the mean log losses against positive and negative labels. The second term is an
    unbiased estimate of the risk on the negatives, clipped at 0 to prevent overfitting.
    """
    n_examples, n_trusted = examples.selectExpr("count(*)", "count_if(trusted)").first()

    def compute_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pos_loss, neg_loss, unlabelled_loss = _sum_losses(examples, design, weights)
        positive_risk = (prior * pos_loss + _ridge_penalty(weights, ridge)) / n_trusted
        return (
            positive_risk,
            unlabelled_loss / n_examples - prior * neg_loss / n_trusted,
        )

    return _minimise(compute_risks, num_weights)


def _pack_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a value, gradient and Hessian into one matrix so they can be added and scaled together."""
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _ridge_penalty(weights: np.ndarray, ridge: float) -> np.ndarray:
    return ridge * _pack_expansion(weights @ weights / 2, weights, np.eye(len(weights)))


def _sum_losses(examples: DataFrame, design: Design, weights: np.ndarray) -> np.ndarray:
    """Return second-order expansions of three summed losses.

    In order: trusted examples labelled positive, trusted examples labelled negative, and all
    examples labelled negative.
    """

    def compute_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
        inputs = design(to_matrix(batch["features"]))
        trusted = inputs[batch["trusted"].to_numpy(zero_copy_only=False)]
        return np.array(
            [_loss_as_negative(rows, weights) for rows in (-trusted, trusted, inputs)]
        )

    return sum_batches(examples, compute_batch_losses).reshape(3, len(weights) + 1, -1)


def _loss_as_negative(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    margins = inputs @ weights
    probs = sigmoid(margins)
    scaled = inputs * np.sqrt(probs * (1 - probs))[:, None]
    return _pack_expansion(
        np.logaddexp(0, margins).sum(), probs @ inputs, scaled.T @ scaled
    )


def _score_histograms(
    design: Design, weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    scores = np.tanh(design(to_matrix(batch["features"])) @ weights / 8)
    trusted = scores[batch["trusted"].to_numpy(zero_copy_only=False)]
    return np.array(
        [np.histogram(values, _SCORE_BINS, (-1, 1))[0] for values in (trusted, scores)]
    )


def _minimise(objective: Callable, num_weights: int) -> np.ndarray:
    """Minimise f + max(0, g) by damped Newton steps. `objective` returns expansions of f and g."""
    best_weights = np.zeros(num_weights)
    step = np.zeros(num_weights)
    best_loss = math.inf
    for _ in range(_MAX_PASSES):
        smooth, clipped = objective(best_weights + step)
        loss = smooth[0, 0] + max(clipped[0, 0], 0)
        if abs(best_loss - loss) < _TOLERANCE:
            break
        if loss < best_loss:
            best_weights = best_weights + step
            step = _newton_step(smooth, clipped)
            best_loss = loss
        else:
            step = step / 2
    return best_weights


def _newton_step(smooth: np.ndarray, clipped: np.ndarray) -> np.ndarray:
    """Return the Newton step on f + alpha * g, bisecting alpha in [0, 1] to bring g closest to 0."""
    low, high = 0.0, 1.0
    while high - low > _TOLERANCE:
        alpha = (low + high) / 2
        combined = smooth + alpha * clipped
        step = -np.linalg.solve(combined[1:, 1:], combined[0, 1:])
        low, high = (
            (alpha, high) if clipped[0, 0] + clipped[0, 1:] @ step > 0 else (low, alpha)
        )
    return step
