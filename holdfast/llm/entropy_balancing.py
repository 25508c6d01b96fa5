"""Fit sampling rates to token targets with entropy balancing (Hainmueller, 2012).

The rates minimise the KL divergence of the mixed token distribution from the corpus distribution,
subject to each source meeting its target and each stratum (e.g. language) keeping its share:

    rate = min(max_rate, exp(source multiplier + stratum multiplier)),

where the Lagrange multipliers minimise a convex dual. The source block of the Hessian is diagonal,
so each source's multiplier is solved within its own row, and only a Newton system with one equation
per stratum is aggregated. There is no limit on the number of sources.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.llm.expressions import array_sum, constant_array, let

# Softens the stratum constraints so that source targets that conflict with them can still be met.
_SLACK = 0.01
_TOLERANCE = 1e-5
_MAX_PASSES = 60
_MAX_STEP = 4.0


def fit_sampling_rates(sources: DataFrame, max_rate: float) -> DataFrame:
    """Fit each source to its `target`, replacing `cells` with `rates`, a stratum-to-rate map.

    `cells` is an array of (stratum, tokens), with zero-based strata and positive token counts.
    Targets are met exactly after every Newton step, while the strata converge to their shares.
    """
    stratum_totals = (
        sources.select(inline("cells")).groupBy("stratum").agg(F.sum("tokens"))
    )
    tokens = np.array([count for _, count in sorted(stratum_totals.collect())], float)
    total_target = sources.agg(F.sum("target")).first()[0]
    multipliers = step = np.zeros(len(tokens))
    if not total_target:
        return _with_rates(sources, multipliers, max_rate)
    stratum_targets = tokens * total_target / tokens.sum()
    best_loss = math.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _evaluate_dual(
            sources, multipliers + step, stratum_targets, max_rate
        )
        if loss > best_loss:
            step = step / 2
            continue
        multipliers, best_loss = multipliers + step, loss
        if np.all(np.abs(gradient) <= _TOLERANCE * stratum_targets):
            break
        step = -np.linalg.solve(hessian, gradient)
        step *= min(1.0, max(_MAX_STEP, np.abs(multipliers).max()) / np.abs(step).max())
    # Summation order is nondeterministic, so round off floating-point noise for reproducibility.
    return _with_rates(sources, multipliers.round(6), max_rate)


def _with_rates(
    sources: DataFrame, multipliers: np.ndarray, max_rate: float
) -> DataFrame:
    rates = map_from_arrays("cells.stratum", "cells.rate")
    return (
        _solve_cell_rates(sources, multipliers, max_rate)
        .withColumn("rates", rates)
        .drop("cells")
    )


def _solve_cell_rates(
    sources: DataFrame, multipliers: np.ndarray, max_rate: float
) -> DataFrame:
    """Add a `rate` to each cell such that every source meets its target.

    A source's sampled token count is concave and piecewise linear in its scale, exp(multiplier), so
    Newton's method starting from zero is exact after one step per cell.
    """
    factors = constant_array(np.exp(multipliers).tolist(), "double")

    def newton_step(scale: Column, _: Column) -> Column:
        uncapped = F.filter(
            "cells", lambda cell: scale * factors[cell["stratum"]] < max_rate
        )
        capped_tokens = array_sum(col("cells.tokens")) - array_sum(uncapped["tokens"])
        slopes = transform(
            uncapped, lambda cell: cell["tokens"] * factors[cell["stratum"]]
        )
        root = try_divide(
            col("target") - max_rate * capped_tokens, array_sum(slopes, "double")
        )
        return greatest(root, scale)

    def assign_rates(scale: Column) -> Column:
        def with_rate(cell: Column) -> Column:
            return cell.withField(
                "rate", least(scale * factors[cell["stratum"]], lit(max_rate))
            )

        return transform("cells", with_rate)

    return sources.withColumn(
        "cells", let(aggregate("cells", lit(0.0), newton_step), assign_rates)
    )


def _evaluate_dual(
    sources: DataFrame,
    multipliers: np.ndarray,
    stratum_targets: np.ndarray,
    max_rate: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the dual's value, gradient and Hessian w.r.t. the stratum multipliers in one pass."""

    def curvature(cell: Column) -> Column:
        return when(cell["rate"] < max_rate, cell["tokens"] * cell["rate"]).otherwise(
            0.0
        )

    num_strata, cell = len(multipliers), col("cell")
    curvatures = transform("cells", curvature)
    cells = _solve_cell_rates(sources, multipliers, max_rate).select(
        map_from_arrays("cells.stratum", curvatures).alias("beside"),
        array_sum(curvatures, "double").alias("of_source"),
        explode("cells").alias("cell"),
    )
    sampled_tokens = cell["tokens"] * cell["rate"]
    share = try_divide(curvature(cell), "of_source")
    couplings = [F.sum(zeroifnull(share * col("beside")[j])) for j in range(num_strata)]
    stratum_sums = cells.groupBy("cell.stratum").agg(
        F.sum(sampled_tokens),
        F.sum(sampled_tokens * (1 - zeroifnull(log(cell["rate"])))),
        F.sum(curvature(cell)),
        array(*couplings),
    )
    _, mixed_tokens, entropy, diagonal, coupling = map(
        np.array, zip(*sorted(stratum_sums.collect()))
    )
    slack = _SLACK * stratum_targets * multipliers
    loss = entropy.sum() + multipliers @ (mixed_tokens - stratum_targets + slack / 2)
    return (
        loss,
        mixed_tokens - stratum_targets + slack,
        np.diag(diagonal + _SLACK * stratum_targets) - coupling,
    )
