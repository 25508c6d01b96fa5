"""Binned comparisons of reference and current data, to explain drift or approximate it quickly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from holdfast.functions.literals import is_in, literal, lookup
from holdfast.functions.values import as_number
from holdfast.operators import drift
from holdfast.operators.counts import (
    VALUE_KEY,
    aggregate_by_category,
    aggregate_by_feature,
    value_counts,
)
from holdfast.operators.grouping import aggregate, union_datasets, union_all
from holdfast.operators.ordering import over, running_totals
from holdfast.schema import Roles
from holdfast.settings import DriftSettings
from holdfast.sources.tables import collect_single_row

HISTOGRAM_BINS = 10
STABILITY_BINS = 10
# Lower bound on a bin's share in the PSI, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001
GRID_STEP = 0.004

_SIDE_ROW_COUNTS = [
    f"count_if(dataset = '{side}') AS {side}_count" for side in drift.SIDES
]


def share_comparison(counts: DataFrame) -> DataFrame:
    """Compute each category's reference and current count and share from value counts."""
    category_counts = counts.filter("category IS NOT NULL")
    sum_exprs = (f"sum({side}) AS {side}_total" for side in drift.SIDES)
    totals_per_feature = broadcast(aggregate(category_counts, ["feature"], *sum_exprs))
    return category_counts.join(totals_per_feature, "feature").selectExpr(
        "feature",
        "category",
        *(f"{side} AS {side}_count" for side in drift.SIDES),
        f"{drift.REFERENCE_SHARE} AS reference_share",
        f"{drift.CURRENT_SHARE} AS current_share",
    )


def new_categories(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return categories found only in `current`, with row counts and first and last `seen_at`."""
    datasets = {
        "reference": reference.withColumn("seen_at", lit(None)),
        "current": current,
    }
    combined = union_datasets(datasets, ["seen_at", *features])
    category_stats = aggregate_by_category(
        combined,
        features,
        [],
        *_SIDE_ROW_COUNTS,
        "min(seen_at) AS first_seen_at",
        "max(seen_at) AS last_seen_at",
    )
    return category_stats.filter(
        "reference_count = 0 AND category IS NOT NULL"
    ).selectExpr(
        "feature",
        "category",
        "current_count AS row_count",
        f"current_count / {current.count()} AS row_share",
        "first_seen_at",
        "last_seen_at",
    )


def histograms(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count both datasets in ten equal bins over the reference range, plus underflow and overflow."""
    bounds = collect_single_row(
        reference.selectExpr(
            *(
                f"array(min({as_number(name)}), max({as_number(name)})) AS {name}"
                for name in features
            )
        )
    )

    def bin_expr(name: str) -> str:
        value, (low, high) = as_number(name), map(literal, bounds[name])
        bin_index = (
            f"1 + int(floor({HISTOGRAM_BINS} * ({value} - {low}) / ({high} - {low})))"
        )
        return (
            f"CASE WHEN {value} < {low} THEN 0 WHEN {value} > {high} THEN {HISTOGRAM_BINS + 1} "
            f"WHEN {value} = {high} THEN {HISTOGRAM_BINS} "
            f"WHEN {value} < {high} THEN least({bin_index}, {HISTOGRAM_BINS}) END"
        )

    combined = union_datasets({"reference": reference, "current": current}, features)
    binned = aggregate_by_feature(
        combined,
        {name: bin_expr(name) for name in features},
        "bin",
        ["bin"],
        *_SIDE_ROW_COUNTS,
    )
    counts = aggregate(
        binned.selectExpr("*", f"explode(sequence(0, {HISTOGRAM_BINS + 1})) AS bin_no"),
        ["feature", "bin_no"],
        *(
            f"sum(if(bin = bin_no, {side}_count, 0)) AS {side}_count"
            for side in drift.SIDES
        ),
    )
    min_values, max_values = (
        {name: bounds[name][i] for name in features} for i in (0, 1)
    )
    low = f"double({lookup('feature', min_values)})"
    high = f"double({lookup('feature', max_values)})"
    lower_edge = f"{low} + (bin_no - 1) * ({high} - {low}) / {HISTOGRAM_BINS}"
    return counts.filter(f"{low} IS NOT NULL").selectExpr(
        "feature",
        "bin_no",
        f"if(bin_no = 0, NULL, {lower_edge}) AS lower_edge",
        "reference_count",
        "current_count",
    )


def population_stability_index(
    counts: DataFrame, roles: Roles, settings: DriftSettings
) -> DataFrame:
    """Compute each feature's population stability index (PSI) from materialized value counts.

    Continuous features are binned by reference decile. The bin index follows from the fraction of
    reference values below each value, so the decile boundaries never need to be computed.
    """
    is_continuous = is_in("feature", roles.continuous)
    needs_binning = f"({is_continuous} AND value IS NOT NULL)"
    valid_counts = drift.zero_missing_counts(counts)
    cumulative = running_totals(
        valid_counts.filter(needs_binning), ["feature"], "value", ["reference"]
    )
    decile = f"{STABILITY_BINS} * (reference_through - reference) DIV greatest(reference_total, 1)"
    last_bin = STABILITY_BINS - 1
    binned = cumulative.selectExpr(
        "feature", f"least({decile}, {last_bin}) AS value", *drift.SIDES
    )
    bins = aggregate(
        union_all([binned, valid_counts.filter(f"NOT {needs_binning}")]),
        VALUE_KEY,
        *(f"sum({side}) AS {side}" for side in drift.SIDES),
    )
    sum_exprs = (f"sum({side}) AS {side}_total" for side in drift.SIDES)
    totals_per_feature = broadcast(aggregate(valid_counts, ["feature"], *sum_exprs))
    ref_share, cur_share = (
        f"greatest({share}, {literal(MIN_BIN_SHARE)})"
        for share in (drift.REFERENCE_SHARE, drift.CURRENT_SHARE)
    )
    is_comparable = "sum(reference) > 0 AND sum(current) > 0"
    bin_count = f"if({is_continuous}, count_if(value < {last_bin}) + 1, {drift.DISTINCT_VALUES})"
    return aggregate(
        bins.join(totals_per_feature, "feature"),
        ["feature"],
        f"if({is_comparable}, int({bin_count}), NULL) AS bin_count",
        f"if({is_comparable}, sum(({cur_share} - {ref_share}) * ln({cur_share} / {ref_share})), NULL) AS psi",
    ).selectExpr("*", f"psi >= {literal(settings.psi_limit)} AS drifted")


def approximate_distances(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    settings: DriftSettings,
) -> DataFrame:
    """Approximate Wasserstein drift scores to within 0.008 plus 0.2%, without sorting raw values.

    Values are quantized to a grid whose steps widen with distance from the reference mean, so
    outliers keep their weight. A few thousand points cover typical data; 360,000 cover any double.
    """
    agg_exprs = (
        f"array(avg({as_number(name)}), stddev_pop({as_number(name)})) AS {name}"
        for name in features
    )
    moments = collect_single_row(reference.selectExpr(*agg_exprs))

    def quantize_expr(name: str) -> str:
        mean, stddev = (moment or 0.0 for moment in moments[name])
        z = f"(({name} - {literal(mean)}) / {literal(max(stddev, drift.MIN_STDDEV))})"
        return f"sign({z}) * rint(log1p(abs({z})) / {literal(GRID_STEP)}) AS {name}"

    datasets = {"reference": reference, "current": current}
    quantized = {
        side: df.selectExpr(*map(quantize_expr, features))
        for side, df in datasets.items()
    }
    grid_counts = drift.zero_missing_counts(
        value_counts(quantized, Roles(tuple(features), ()))
    ).selectExpr(
        "*", f"coalesce(sign(value) * expm1(abs(value) * {literal(GRID_STEP)}), 0) AS z"
    )
    window = over(["feature"], "z")
    cdf_diff = " - ".join(
        f"try_divide(sum({side}) {window}, sum({side}) OVER (PARTITION BY feature))"
        for side in drift.SIDES
    )
    areas = grid_counts.selectExpr(
        "*", f"abs({cdf_diff}) * (coalesce(lead(z) {window}, z) - z) AS area"
    )
    return aggregate(
        areas,
        ["feature"],
        *drift.SIDE_COUNTS,
        "sum(area) AS score",
        f"{drift.is_drift('sum(area)', settings)} AS drifted",
    )
