"""Two-sample drift tests on value counts with `reference` and `current` columns.

These tests suit small reference datasets. With enough rows, any difference is statistically
significant, so the drift check uses distance metrics by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from holdfast.functions.literals import literal
from holdfast.functions.tails import p_value
from holdfast.operators import drift
from holdfast.operators.counts import IS_PRESENT
from holdfast.operators.grouping import aggregate

P_VALUE_DECIMALS = 6


def _with_significance(
    statistics: DataFrame, p_value_col: Column, alpha: float
) -> DataFrame:
    return statistics.withColumn("tail", p_value_col).selectExpr(
        *statistics.columns,
        f"round(tail, {P_VALUE_DECIMALS}) AS p_value",
        f"tail < {literal(alpha)} AS drifted",
    )


def ks_test(counts: DataFrame, alpha: float, keys: Sequence[str] = ()) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on the maximum distance between the two empirical CDFs."""
    statistics = drift.feature_statistics(counts, keys).selectExpr(
        *keys, "feature", "reference_count", "current_count", "ks AS statistic"
    )
    return _with_significance(
        statistics, p_value("'ks'", f"statistic * {drift.KS_SCALE}"), alpha
    )


def chi_square_test(
    counts: DataFrame, alpha: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's test of homogeneity over all values in either sample, without pooling.

    `keys` identify the few tables being compared, so per-feature totals are safe to broadcast.
    """
    group_keys = [*keys, "feature"]
    cells = drift.zero_missing_counts(counts)
    totals = aggregate(
        cells, group_keys, *(f"sum({side}) AS {side}_total" for side in drift.SIDES)
    )
    dof = f"int({drift.DISTINCT_VALUES} - 1)"
    statistics = aggregate(
        cells.join(totals.hint("broadcast"), group_keys),
        group_keys,
        f"{drift.CHI_SQUARE} AS statistic",
        f"if(sum(reference) > 0 AND sum(current) > 0, {dof}, NULL) AS degrees_of_freedom",
    )
    return _with_significance(
        statistics, p_value("'chi_square'", "statistic", "degrees_of_freedom"), alpha
    )


def z_test(counts: DataFrame, alpha: float, keys: Sequence[str] = ()) -> DataFrame:
    """Run a two-proportion z-test on each binary feature, using the value that sorts last."""
    category_expr = "coalesce(category, string(bigint(value)))"
    binary_features = aggregate(
        counts.filter(f"{IS_PRESENT} AND reference + current > 0"),
        [*keys, "feature"],
        "sum(reference) AS n",
        "sum(current) AS m",
        "count(*) AS distinct_values",
        f"max(struct({category_expr} AS category, reference, current)) AS later",
    ).filter("distinct_values = 2 AND n > 0 AND m > 0")
    pooled = "((later.reference + later.current) / (n + m))"
    standard_error = f"sqrt({pooled} * (1 - {pooled}) * (1 / n + 1 / m))"
    statistics = binary_features.selectExpr(
        *keys,
        "feature",
        "later.category",
        "later.reference / n AS reference_share",
        "later.current / m AS current_share",
        f"(later.current / m - later.reference / n) / {standard_error} AS statistic",
    )
    return _with_significance(statistics, p_value("'z_test'", "statistic"), alpha)
