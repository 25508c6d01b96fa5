"""Feature-level and table-level data quality summaries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row

from holdfast.functions.features import DERIVED_FEATURE_INPUTS, derived_formulas
from holdfast.functions.literals import is_in, literal
from holdfast.functions.sketches import SKETCH_PART, sketch_points
from holdfast.functions.values import as_category, as_number, is_missing
from holdfast.operators.counts import (
    IS_PRESENT,
    unpivot_datasets,
    aggregate_by_feature,
    with_null_row,
)
from holdfast.operators.grouping import aggregate, union_all
from holdfast.operators.ordering import running_totals
from holdfast.schema import FEATURE_TYPES, Roles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Stored derived features are rounded to four decimals, so they may be off by this much.
PARITY_TOLERANCE = 0.0001
# This HyperLogLog sketch size gives distinct counts a standard error of 0.6 percent.
_DISTINCT_SKETCH_BITS = 15

_IS_OBSERVED = f"({IS_PRESENT} AND n > 0)"
_COUNT_AGGREGATES = (
    f"sum(if({IS_PRESENT}, n, 0)) AS value_count",
    f"sum(if({IS_PRESENT}, 0, n)) AS missing_count",
    f"try_divide(sum(if({IS_PRESENT}, 0, n)), sum(n)) AS missing_share",
    f"count_if({_IS_OBSERVED}) AS distinct_count",
)


def _quantile(q: float) -> str:
    """Return a SQL aggregate for quantile `q`, using linear interpolation."""
    position = f"{literal(q)} * (n_total - 1)"
    lower = f"min(value) FILTER (WHERE n_through > floor({position}))"
    upper = f"min(value) FILTER (WHERE n_through > ceil({position}))"
    return f"{lower} + max({position} % 1) * ({upper} - {lower})"


def missing_summary(counts: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Count present, missing and distinct values per dataset and feature, from value counts."""
    return aggregate(
        unpivot_datasets(counts, datasets), ["dataset", "feature"], *_COUNT_AGGREGATES
    )


def numeric_summary(
    counts: DataFrame, datasets: Sequence[str], roles: Roles
) -> DataFrame:
    """Compute exact statistics per dataset and numeric feature from materialised value counts."""
    keys = ["dataset", "feature"]
    numeric_counts = unpivot_datasets(
        counts.filter(is_in("feature", roles.numeric)), datasets
    )
    observed = numeric_counts.filter(_IS_OBSERVED).selectExpr("*", "n * value AS mass")
    cumulative = running_totals(observed, keys, "value", ["n", "mass"])
    sum_of_squares = "sum(n * pow(value - mass_total / n_total, 2))"
    return aggregate(
        union_all([cumulative, numeric_counts.filter(f"NOT {IS_PRESENT}")]),
        keys,
        *_COUNT_AGGREGATES,
        "max(mass_total / n_total) AS mean_value",
        f"sqrt(try_divide({sum_of_squares}, max(n_total) - 1)) AS std_value",
        "min(value) AS min_value",
        *(f"{_quantile(q)} AS {name}" for name, q in QUARTILES.items()),
        "max(value) AS max_value",
        "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS most_common",
    )


def categorical_summary(
    counts: DataFrame, datasets: Sequence[str], roles: Roles
) -> DataFrame:
    """Compute counts and the mode per dataset and categorical feature, from value counts."""
    observed_filter = f"FILTER (WHERE {_IS_OBSERVED})"
    return aggregate(
        unpivot_datasets(counts.filter(is_in("feature", roles.categorical)), datasets),
        ["dataset", "feature"],
        *_COUNT_AGGREGATES,
        f"min_by(category, struct(-n, category)) {observed_filter} AS most_common",
        f"max(n) {observed_filter} / sum(n) {observed_filter} AS most_common_share",
    )


def approximate_summary(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and distinct counts per numeric feature in one scan.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    value_hash = "CASE WHEN value IS NOT NULL THEN xxhash64(value) END"
    sketches = aggregate_by_feature(
        with_null_row(df.selectExpr(*feature_names, SKETCH_PART)),
        {name: as_number(name) for name in feature_names},
        "value",
        ["part"],
        "count(value) AS n",
        f"hll_sketch_agg({value_hash}, {_DISTINCT_SKETCH_BITS}) AS variety",
        "min(value) AS low",
        "max(value) AS high",
        f"{sketch_points('value')} AS points",
    )
    first_point_filter = "FILTER (WHERE coalesce(at, 0) = 0)"
    return aggregate(
        sketches.selectExpr("*", "posexplode_outer(points) AS (at, point)"),
        ["feature"],
        f"sum(n) {first_point_filter} AS value_count",
        f"hll_sketch_estimate(hll_union_agg(variety) {first_point_filter}) AS distinct_count",
        "min(low) AS min_value",
        *(
            f"percentile(point, {literal(q)}, n) AS {name}"
            for name, q in QUARTILES.items()
        ),
        "max(high) AS max_value",
    )


def _table_summary(df: DataFrame, roles: Roles, feature_stats: list[Row]) -> DataFrame:
    """Summarise a table. Only columns with the same `digest` need a row-by-row duplicate check."""
    equality_checks = defaultdict(list)
    for left, right in combinations(feature_stats, 2):
        if left.digest == right.digest:
            equality_checks[right.feature].append(
                f"bool_and({left.feature} <=> {right.feature})"
            )
    duplicate_count = " + ".join(
        f"int({' OR '.join(checks)})" for checks in equality_checks.values()
    )
    feature_exprs = [f"{as_number(name)} AS {name}" for name in roles.numeric]
    feature_exprs += [f"{as_category(name)} AS {name}" for name in roles.categorical]
    distinct_rows = aggregate(
        df.selectExpr(*feature_exprs), roles.features, "count(*) AS n"
    )
    null_count = " + ".join(f"int({name} IS NULL)" for name in roles.features)
    return distinct_rows.selectExpr("*", f"{null_count} AS gaps").selectExpr(
        "coalesce(sum(n), 0) AS row_count",
        "coalesce(sum(n * gaps), 0) AS missing_cells",
        "coalesce(sum(if(gaps > 0, n, 0)), 0) AS rows_with_missing",
        "coalesce(sum(n - 1), 0) AS duplicate_rows",
        f"{sum(stats.kinds == 0 for stats in feature_stats)} AS empty_columns",
        f"{sum(stats.kinds == 1 for stats in feature_stats)} AS constant_columns",
        f"{duplicate_count or 0} AS duplicate_columns",
    )


def table_summaries(
    tables: dict[str, DataFrame], counts: DataFrame, roles: Roles
) -> DataFrame:
    """Count missing cells, duplicate rows, and empty, constant or duplicate features per table.

    `counts` are the value counts of the same tables.
    """
    feature_stats = aggregate(
        unpivot_datasets(counts, tables).filter("n > 0"),
        ["dataset", "feature"],
        f"count_if({IS_PRESENT}) AS kinds",
        f"bit_xor(xxhash64({is_in('feature', roles.numeric)}, category, value, n)) AS digest",
    ).collect()

    def summarize_table(name: str) -> DataFrame:
        table_stats = [stats for stats in feature_stats if stats.dataset == name]
        summary = _table_summary(tables[name], roles, table_stats)
        return summary.selectExpr(f"{literal(name)} AS dataset", "*")

    return union_all(map(summarize_table, tables))


def derived_feature_parity(df: DataFrame, mean_charge: float) -> DataFrame:
    """Count mismatches between the stored and recomputed values of each derived feature."""
    diff_exprs = []
    for name, formula in derived_formulas(mean_charge).items():
        required_cols = (name, *DERIVED_FEATURE_INPUTS[name])
        any_missing = " OR ".join(
            is_missing(col, FEATURE_TYPES[col]) for col in required_cols
        )
        diff_exprs.append(
            f"if({any_missing}, NULL, abs(double({name}) - ({formula}))) AS {name}"
        )
    totals = df.selectExpr(*diff_exprs).selectExpr(
        *(
            f"struct({literal(name)} AS feature, count({name}) AS compared_rows, "
            f"count(*) - count({name}) AS skipped_rows, "
            f"count_if({name} > {literal(PARITY_TOLERANCE)}) AS mismatches, "
            f"max({name}) AS max_gap) AS {name}"
            for name in DERIVED_FEATURE_INPUTS
        )
    )
    return totals.selectExpr(f"inline(array({', '.join(DERIVED_FEATURE_INPUTS)}))")
