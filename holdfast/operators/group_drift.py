"""Drift detection for many groups, such as weeks or callers, against one shared reference.

Replicating the reference value counts for every group would cost O(groups * values). Instead, both
distances are expressed as sums over each group's own values, with the reference looked up at those
values. The cost is linear in the number of count rows, regardless of the number of groups.

The counts have `n` and `is_reference` columns; the group columns are null on reference rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.literals import is_in, literal
from holdfast.functions.risk import HIGH_RISK_THRESHOLD
from holdfast.functions.values import truncate_to_week
from holdfast.operators import drift
from holdfast.operators.counts import VALUE_KEY, IS_PRESENT
from holdfast.operators.grouping import aggregate, union_all
from holdfast.operators.joins import join_groups, salted_join
from holdfast.operators.ordering import (
    uniform_boundaries,
    quantile_boundaries,
    running_totals,
)
from holdfast.schema import Roles
from holdfast.settings import DriftSettings
from holdfast.sources.scratch import materialize


def _union_with_reference(reference: DataFrame, groups: DataFrame) -> DataFrame:
    return union_all(
        [
            groups.selectExpr("*", "false AS is_reference"),
            reference.selectExpr("*", "true AS is_reference"),
        ]
    )


def _running_totals_across_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    boundaries: Sequence[float],
) -> DataFrame:
    """Compute `running_totals` across all groups, handling skew when many groups share a value."""
    value_weights = aggregate(
        df, [*keys, value_col], *(f"sum({name}) AS {name}" for name in weight_cols)
    )
    totals = running_totals(
        value_weights, keys, value_col, weight_cols, boundaries
    ).drop(*weight_cols)
    return salted_join(df, totals, [*keys, value_col], row_key=group_cols)


def wasserstein_by_group(
    counts: DataFrame, keys: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact Wasserstein distance per `keys` and `group_cols`.

    The result is returned as `score`, normalized by the reference standard deviation.

    The distance is the area between two quantile functions. A group's value v spans the quantile
    levels `low` to `high`, and the reference quantile function Q crosses v at level F(v). With L
    the integral of Q, and c the level F(v) clamped to that interval, the value contributes

        v * (2c - low - high) + L(low) + L(high) - 2 L(c).

    For consecutive values, the terms at their shared level cancel unless Q crosses the jump between
    them. Three running totals compute F(v) and L(F(v)), then the quantile intervals, then L at the
    few remaining jumps.
    """
    boundaries = quantile_boundaries(counts, "value")
    partition_cols = [*keys, *group_cols, "is_reference"]
    weighted = counts.selectExpr(
        "*", "if(is_reference, n, 0) AS known", "known * value AS mass"
    )
    cumulative = _running_totals_across_groups(
        weighted, group_cols, keys, "value", ["known", "mass"], boundaries
    )
    with_cdf = cumulative.filter("known_total > 0").selectExpr(
        *partition_cols,
        *("value", "n"),
        "known_through / known_total AS passing",
        "mass_through / known_total AS integral",
        "mass_total / known_total AS mean",
    )
    intervals = running_totals(
        materialize(with_cdf),
        partition_cols,
        "value",
        ["n"],
        boundaries,
        rising=["passing"],
    )
    intervals = intervals.selectExpr(
        "*", "(n_through - n) / n_total AS low", "n_through / n_total AS high"
    )
    crosses_jump = "low BETWEEN passing_before AND passing"
    area_term = (
        "value * (2 * least(greatest(passing, low), high) - low - high) "
        "- if(passing BETWEEN low AND high, 2 * integral, 0) + if(n_through = n_total, mean, 0)"
    )
    levels = aggregate(
        intervals,
        [*partition_cols, f"if(is_reference OR {crosses_jump}, low, 0) AS level"],
        f"sum({area_term}) AS area",
        "sum(if(is_reference, value - coalesce(value_before, 0), 0)) AS rise",
        "sum(if(is_reference, n / n_total * pow(value - mean, 2), 0)) AS variance",
    )
    steps = materialize(levels).selectExpr("*", "rise * level AS moment")
    weight_cols = ["rise", "moment", "variance"]
    level_boundaries = uniform_boundaries(counts.sparkSession)
    integrated = _running_totals_across_groups(
        steps, group_cols, keys, "level", weight_cols, level_boundaries
    )
    area = "abs(sum(area + 2 * (level * rise_through - moment_through)))"
    return aggregate(
        integrated.filter("NOT is_reference"),
        [*keys, *group_cols],
        f"{drift.normalize_by_stddev(area, 'max(variance_total)')} AS score",
    )


def jensen_shannon_by_group(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Jensen-Shannon distance per feature and `group_cols`, returned as `score`.

    Values found only in the reference each add their share times ln 2, so they form a single term.
    """
    keys = ["feature", *group_cols]
    join_key = f"struct({', '.join(VALUE_KEY)}) AS cell"
    reference = counts.filter("is_reference").selectExpr(
        "feature", join_key, "n AS reference"
    )
    current = counts.filter("NOT is_reference").selectExpr(
        *keys, join_key, "n AS current"
    )
    totals_per_feature = aggregate(
        reference, ["feature"], "sum(reference) AS reference_total"
    )
    group_totals = aggregate(current, keys, "sum(current) AS current_total")
    joined = salted_join(
        current, reference.drop("feature"), ["cell"], row_key=group_cols
    )
    with_totals = join_groups(joined, group_totals, keys)
    with_totals = with_totals.fillna({"reference": 0}).join(
        broadcast(totals_per_feature), "feature"
    )
    group_term = (
        f"sum({drift.jensen_shannon_term(drift.REFERENCE_SHARE, drift.CURRENT_SHARE)})"
    )
    unmatched_term = "ln(2) * (1 - sum(reference) / max(reference_total))"
    return aggregate(
        with_totals,
        keys,
        f"{drift.root(f'({group_term} + {unmatched_term}) / 2')} AS score",
    )


def drift_by_group(
    reference: DataFrame,
    current: DataFrame,
    group_cols: Sequence[str],
    roles: Roles,
    settings: DriftSettings,
) -> DataFrame:
    """Compute drift per group and feature: record_count, current_count, score and drifted.

    Both inputs hold value counts in `n`; `current` is also grouped by `group_cols`.
    """
    counts = materialize(_union_with_reference(reference, current))
    non_missing = counts.filter(IS_PRESENT)
    is_continuous = is_in("feature", roles.continuous)
    parts = [
        counts.filter("NOT is_reference"),
        wasserstein_by_group(
            non_missing.filter(is_continuous), ["feature"], group_cols
        ),
        jensen_shannon_by_group(non_missing.filter(f"NOT {is_continuous}"), group_cols),
    ]
    return aggregate(
        union_all(parts),
        [*group_cols, "feature"],
        "sum(n) AS record_count",
        f"sum(if({IS_PRESENT}, n, 0)) AS current_count",
        "max(score) AS score",
        f"{drift.is_drift('max(score)', settings)} AS drifted",
    )


def score_drift(prediction_log: DataFrame, settings: DriftSettings) -> DataFrame:
    """Compute weekly prediction drift per model version, using its first week as the reference."""
    keys = ["version_id", "week_start"]
    predictions = prediction_log.filter("version_id IS NOT NULL").selectExpr(
        "prediction_id",
        "version_id",
        f"{truncate_to_week('served_at')} AS week_start",
        "probability",
    )
    counts = materialize(
        aggregate(
            predictions.distinct(), [*keys, "probability AS value"], "count(*) AS n"
        )
    )
    first_weeks = aggregate(counts, ["version_id"], "min(week_start) AS week_start")
    reference = counts.join(first_weeks, keys, "left_semi").drop("week_start")
    distances = wasserstein_by_group(
        materialize(_union_with_reference(reference, counts)),
        ["version_id"],
        ["week_start"],
    )
    score = "min(score)"
    return aggregate(
        union_all([counts, distances, first_weeks.selectExpr("*", "0D AS score")]),
        keys,
        "sum(n) AS predictions",
        "sum(n * value) / sum(n) AS mean_probability",
        f"sum(if(value >= {literal(HIGH_RISK_THRESHOLD)}, n, 0)) / sum(n) AS high_risk_share",
        f"{score} AS score",
        f"{drift.is_drift(score, settings)} AS drifted",
    )
