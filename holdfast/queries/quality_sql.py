"""DuckDB reference SQL for the exact data quality queries."""

from itertools import combinations

from holdfast.queries.common_sql import (
    cells,
    union_datasets,
    derived_features,
    names,
    quoted,
    safe_divide,
    union,
)
from holdfast.schema import CATEGORICAL, DERIVED, FEATURES, NUMERIC, SERVICES

_TABLES = ("train_set", "test_set", "live_set")
_COMPARED_TABLES = ("train_set", "live_set")


def _union_with_row_numbers(*tables: str) -> str:
    return f"MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {union_datasets(*tables)})"


def _summary(features: tuple[str, ...], value_col: str, agg_exprs: str) -> str:
    return f"""
        WITH customers AS {_union_with_row_numbers(*_TABLES)}
        SELECT dataset, feature, count(category) AS value_count,
            count(row_no) - count(category) AS missing_count,
            {safe_divide("missing_count", "count(row_no)")} AS missing_share,
            count(DISTINCT {value_col}) AS distinct_count, {agg_exprs}
        FROM {names(_TABLES, "dataset")} CROSS JOIN {names(features)} LEFT JOIN (
            SELECT *, count({value_col}) OVER (PARTITION BY dataset, feature, {value_col}) AS times
            FROM {cells("customers", features, "dataset, row_no")}) USING (dataset, feature)
        GROUP BY dataset, feature"""


NUMERIC_SUMMARY = _summary(
    NUMERIC,
    "x",
    """avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value, first(x ORDER BY times DESC, x) AS most_common""",
)

CATEGORICAL_SUMMARY = _summary(
    CATEGORICAL,
    "category",
    f"""first(category ORDER BY times DESC, category) AS most_common,
    {safe_divide("max(times)", "count(category)")} AS most_common_share""",
)

DATASET_SUMMARY = f"""
    WITH customers AS {_union_with_row_numbers(*_TABLES)},
    cell AS MATERIALIZED (
        SELECT dataset, row_no, feature, coalesce(x::varchar, category) AS text
        FROM {cells("customers", FEATURES, "dataset, row_no")}),
    by_row AS (
        SELECT dataset, count(*) AS total, sum(gaps) AS gaps, count(*) FILTER (gaps > 0) AS gappy,
            count(*) - count(DISTINCT content) AS repeats
        FROM (
            SELECT dataset, count(*) - count(text) AS gaps, list(text ORDER BY feature) AS content
            FROM cell GROUP BY dataset, row_no)
        GROUP BY dataset),
    by_column AS (
        SELECT dataset, count(*) FILTER (kinds = 0) AS blank, count(*) FILTER (kinds = 1) AS fixed,
            count(*) - count(DISTINCT (feature IN ({quoted(NUMERIC)}), content)) AS copies
        FROM (
            SELECT dataset, feature, count(DISTINCT text) AS kinds,
                list(text ORDER BY row_no) AS content
            FROM cell GROUP BY dataset, feature)
        GROUP BY dataset)
    SELECT dataset, coalesce(total, 0) AS row_count, coalesce(gaps, 0)::bigint AS missing_cells,
        coalesce(gappy, 0) AS rows_with_missing, coalesce(repeats, 0) AS duplicate_rows,
        coalesce(blank, 0)::int AS empty_columns, coalesce(fixed, 0)::int AS constant_columns,
        coalesce(copies, 0)::int AS duplicate_columns
    FROM {names(_TABLES, "dataset")}
    LEFT JOIN by_row USING (dataset) LEFT JOIN by_column USING (dataset)"""

_MEAN_RANKS = ", ".join(
    f"""rank() OVER (PARTITION BY dataset ORDER BY {name})
        + (count(*) OVER (PARTITION BY dataset, {name}) - 1) / 2 AS {name}_rank"""
    for name in NUMERIC
)
NUMERIC_CORRELATIONS = f"""
    WITH ranked AS MATERIALIZED (
        SELECT *, {_MEAN_RANKS} FROM {union_datasets(*_COMPARED_TABLES)}
        WHERE {" AND ".join(f"isfinite({name}::double)" for name in NUMERIC)})
    FROM """ + union(
    f"""SELECT dataset, '{a}' AS feature_a, '{b}' AS feature_b, count({a}) AS row_count,
        nullif(corr({a}, {b}), 'nan') AS pearson,
            nullif(corr({a}_rank, {b}_rank), 'nan') AS spearman
    FROM {names(_COMPARED_TABLES, "dataset")} LEFT JOIN ranked USING (dataset) GROUP BY dataset"""
    for a, b in combinations(sorted(NUMERIC), 2)
)

CATEGORICAL_ASSOCIATIONS = f"""
    WITH customers AS {_union_with_row_numbers(*_COMPARED_TABLES)},
    cell AS (FROM {cells("customers", CATEGORICAL, "dataset, row_no")} WHERE category IS NOT NULL),
    observed AS MATERIALIZED (
        SELECT a.dataset, a.feature AS feature_a, b.feature AS feature_b,
            a.category AS u, b.category AS v, count(*) AS o
        FROM cell a JOIN cell b ON a.row_no = b.row_no AND a.feature < b.feature GROUP BY ALL),
    across AS (SELECT dataset, feature_a, feature_b, u, sum(o) AS r FROM observed GROUP BY ALL),
    down AS (SELECT dataset, feature_a, feature_b, v, sum(o) AS c FROM observed GROUP BY ALL),
    totals AS (SELECT dataset, feature_a, feature_b, sum(o)::bigint AS n
        FROM observed GROUP BY ALL),
    measured AS (
        SELECT dataset, feature_a, feature_b, n,
            sum((coalesce(o, 0) - r * c / n) ^ 2 / (r * c / n)) AS chi2,
            least(count(DISTINCT u), count(DISTINCT v)) AS fewer
        FROM across JOIN down USING (dataset, feature_a, feature_b)
        JOIN totals USING (dataset, feature_a, feature_b)
        LEFT JOIN observed USING (dataset, feature_a, feature_b, u, v) GROUP BY ALL)
    SELECT dataset, feature_a, feature_b, coalesce(n, 0) AS row_count,
        sqrt({safe_divide("chi2", "n * (fewer - 1)")}) AS cramers_v
    FROM {names(_COMPARED_TABLES, "dataset")} CROSS JOIN {names(CATEGORICAL, "feature_a")}
    JOIN {names(CATEGORICAL, "feature_b")} ON feature_a < feature_b
    LEFT JOIN measured USING (dataset, feature_a, feature_b)"""

_CLEANED_INPUTS = ", ".join(
    [
        *(f"nullif({name}, '') AS {name}" for name in SERVICES),
        *(
            f"CASE WHEN isfinite({name}::double) THEN {name} END AS {name}"
            for name in NUMERIC[:3]
        ),
    ]
)
FEATURE_PARITY_AUDIT = f"""
    WITH customers AS {_union_with_row_numbers("live_set")},
    again AS (SELECT row_no, {derived_features("64.76")} FROM (SELECT row_no, {_CLEANED_INPUTS}
        FROM customers))
    SELECT feature, count(gap) AS compared_rows, count(row_no) - count(gap) AS skipped_rows,
        count(*) FILTER (gap > 0.0001) AS mismatches, max(gap) AS max_gap
    FROM {names(DERIVED)} LEFT JOIN (
        SELECT row_no, feature, abs(a.x - b.x) AS gap
        FROM {cells("customers", DERIVED, "row_no")} a
        JOIN {cells("again", DERIVED, "row_no")} b USING (row_no, feature)) USING (feature)
    GROUP BY feature"""

STREAM_MISSING_VALUES = f"""
    WITH records AS (SELECT DISTINCT *, coalesce(seen_at, loaded_at)::date AS seen_on FROM live_set)
    SELECT seen_on, feature, count(*) AS record_count, count(*) - count(category) AS missing_count,
        missing_count / record_count AS missing_share
    FROM {cells("records", FEATURES, "seen_on")} GROUP BY seen_on, feature"""
