"""Feature-level and dataset-level drift detection between reference and current data.

Drift is computed from value counts with `reference` and `current` columns. `keys` identify segments
present in both datasets; each segment is compared with the matching reference segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import is_in, literal
from holdfast.functions.tails import p_value
from holdfast.operators.counts import IS_PRESENT
from holdfast.operators.grouping import aggregate
from holdfast.operators.ordering import running_totals
from holdfast.schema import Roles
from holdfast.settings import DriftSettings

# Lower bound on the reference standard deviation used to normalize distances.
MIN_STDDEV = 0.001
# Adaptive mode uses significance tests up to the reference size threshold and distance metrics
# above it. A numeric feature is continuous if its distinct count exceeds the cardinality threshold.
SMALL_REFERENCE_THRESHOLD = 1000
LOW_CARDINALITY_THRESHOLD = 5

SIDES = ("reference", "current")
SIDE_COUNTS = [f"sum({side}) AS {side}_count" for side in SIDES]
REFERENCE_SHARE = "try_divide(reference, reference_total)"
CURRENT_SHARE = "try_divide(current, current_total)"
DISTINCT_VALUES = "count_if(reference + current > 0)"
# Pearson's chi-square statistic for a two-row contingency table, summed over its columns.
CHI_SQUARE = (
    f"sum(try_divide(pow({REFERENCE_SHARE} - {CURRENT_SHARE}, 2), reference + current) "
    "* reference_total * current_total)"
)
KS_SCALE = "sqrt(try_divide(1D * reference_count * current_count, reference_count + current_count))"


def jensen_shannon_term(p: str, q: str) -> str:
    """Build the term that shares `p` and `q` contribute to twice the Jensen-Shannon divergence."""
    return " + ".join(
        f"if({s} = 0, 0, {s} * ln(2 * {s} / ({p} + {q})))" for s in (p, q)
    )


def root(expr: str) -> str:
    """Build a square root that clamps negative rounding errors to zero and preserves nulls."""
    return f"sqrt(if({expr} < 0, 0, {expr}))"


def normalize_by_stddev(distance: str, variance: str) -> str:
    """Build an expression that divides a distance by the reference standard deviation."""
    return f"{distance} / greatest(sqrt({variance}), {literal(MIN_STDDEV)})"


def is_drift(score: str, settings: DriftSettings) -> str:
    """Build a predicate that checks whether a distance meets the drift threshold."""
    return f"({score} >= {literal(settings.distance_limit)})"


def zero_missing_counts(counts: DataFrame) -> DataFrame:
    """Set missing-value counts to zero, keeping the rows so every feature appears in reports."""
    zeroed = {side: f"if({IS_PRESENT}, {side}, 0) AS {side}" for side in SIDES}
    return counts.selectExpr(*(zeroed.get(name, name) for name in counts.columns))


def feature_statistics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts and exact wasserstein, jensen_shannon, ks and chi_square values per feature.

    A statistic is null if either dataset has no values. `counts` should be materialized.
    """
    group_cols = [*keys, "feature"]
    # Categories are unordered; hashing spreads them across range buckets and still yields totals.
    position = (
        f"if({IS_PRESENT}, coalesce(value, hash(category)), double('inf')) AS position"
    )
    weighted = zero_missing_counts(counts).selectExpr(
        "*", position, "reference * value AS mass"
    )
    totals = running_totals(weighted, group_cols, "position", [*SIDES, "mass"])
    cdf_diff = " - ".join(
        f"try_divide({side}_through - {side}, {side}_total)" for side in SIDES
    )
    area = f"sum(abs({cdf_diff}) * (value - coalesce(position_before, value)))"
    variance = f"sum({REFERENCE_SHARE} * pow(value - try_divide(mass_total, reference_total), 2))"
    return aggregate(
        totals,
        group_cols,
        *SIDE_COUNTS,
        f"{DISTINCT_VALUES} AS distinct_values",
        f"{normalize_by_stddev(area, f'{variance} FILTER (WHERE reference > 0)')} AS wasserstein",
        f"{root(f'sum({jensen_shannon_term(REFERENCE_SHARE, CURRENT_SHARE)}) / 2')} AS jensen_shannon",
        f"max(abs({cdf_diff})) AS ks",
        f"{CHI_SQUARE} AS chi_square",
    )


def with_method(
    statistics: DataFrame, roles: Roles, settings: DriftSettings
) -> DataFrame:
    """Add the drift `method` and `threshold` based on `reference_count` and `distinct_values`."""
    is_continuous = f"{is_in('feature', roles.numeric)} AND distinct_values > {LOW_CARDINALITY_THRESHOLD}"
    is_large_sample = f"reference_count > {SMALL_REFERENCE_THRESHOLD}"
    thresholds = (
        f"{literal(settings.distance_limit)}, {literal(settings.p_value_limit)}"
    )
    return statistics.selectExpr(
        "*",
        f"CASE WHEN {is_large_sample} THEN if({is_continuous}, 'wasserstein', 'jensen_shannon') "
        f"WHEN {is_continuous} THEN 'ks' WHEN distinct_values > 2 THEN 'chi_square' "
        "ELSE 'z_test' END AS method",
        f"if({is_large_sample}, {thresholds}) AS threshold",
    )


def select_drift_methods(
    counts: DataFrame, roles: Roles, settings: DriftSettings
) -> DataFrame:
    """Return the method and threshold that an adaptive drift check would use for each feature."""
    statistics = aggregate(
        zero_missing_counts(counts),
        ["feature"],
        "sum(reference) AS reference_count",
        f"{DISTINCT_VALUES} AS distinct_values",
    )
    return with_method(statistics, roles, settings)


def feature_drift(
    counts: DataFrame, roles: Roles, settings: DriftSettings, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute drift per feature: method, reference_count, current_count, score and drifted.

    Continuous features use the Wasserstein distance and all others use the Jensen-Shannon distance.
    With `settings.adaptive`, the method depends on the data, and a test's score is its p-value.
    """
    statistics = feature_statistics(counts, keys)
    if settings.adaptive:
        test_statistic = (
            f"CASE method WHEN 'ks' THEN ks * {KS_SCALE} WHEN 'chi_square' THEN chi_square "
            "WHEN 'z_test' THEN sqrt(chi_square) END"
        )
        p_value_col = p_value("method", test_statistic, "distinct_values - 1")
        method_stats = with_method(statistics, roles, settings).withColumn(
            "p_value", p_value_col
        )
    else:
        method = (
            f"if({is_in('feature', roles.continuous)}, 'wasserstein', 'jensen_shannon')"
        )
        method_stats = statistics.selectExpr(
            "*", f"{method} AS method", "double(NULL) AS p_value"
        )
    scored = method_stats.selectExpr(
        "*",
        "CASE WHEN reference_count = 0 OR current_count = 0 THEN NULL "
        "WHEN method = 'wasserstein' THEN wasserstein "
        "WHEN method = 'jensen_shannon' THEN jensen_shannon ELSE p_value END AS score",
    )
    is_significant = f"p_value < {literal(settings.p_value_limit)}"
    return scored.selectExpr(
        *keys,
        *("feature", "method", "reference_count", "current_count", "score"),
        f"coalesce({is_significant}, {is_drift('score', settings)}) AS drifted",
    )


def summarize_dataset_drift(
    feature_scores: DataFrame,
    settings: DriftSettings,
    keys: Sequence[str] = (),
    *agg_exprs: str,
) -> DataFrame:
    """Flag dataset drift when the share of scored features that drifted meets the threshold."""
    totals = aggregate(
        feature_scores,
        keys,
        "int(count_if(drifted)) AS drifted_features",
        "int(count(score)) AS total_features",
        "bround(coalesce(avg(int(drifted)), 0), 4) AS drift_share",
        "max(score) AS max_score",
        *agg_exprs,
    )
    has_drift = (
        f"(drifted_features > 0 AND drift_share >= {literal(settings.dataset_share)})"
    )
    return totals.selectExpr(
        f"if({has_drift}, 'drift_detected', 'no_drift') AS status",
        f"{has_drift} AS dataset_drift",
        "*",
    )
