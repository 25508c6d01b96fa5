"""Per-feature value counts, the shared input to drift and data quality reports.

Each column is scanned once and partially aggregated before the shuffle, so frequent values do not
cause skew. All downstream steps operate on the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import literal_list
from holdfast.functions.values import as_category, as_number
from holdfast.operators.grouping import aggregate, union_all
from holdfast.schema import Roles

# Categorical features set `category` and numeric features set `value`. Both are null if missing.
VALUE_KEY = ["feature", "category", "value"]
IS_PRESENT = "(category IS NOT NULL OR value IS NOT NULL)"


def aggregate_by_feature(
    df: DataFrame,
    feature_exprs: dict[str, str],
    value_col: str,
    keys: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Unpivot `feature_exprs` into `value_col`, then aggregate by `feature` and `keys`.

    Features are grouped by index and mapped back to names afterwards, which is several times
    faster than grouping by name.
    """
    exploded = df.selectExpr(
        "*",
        f"posexplode(array({', '.join(feature_exprs.values())})) AS (at, {value_col})",
    )
    totals = aggregate(exploded, ["at", *keys], *agg_exprs)
    return totals.selectExpr(
        f"array({literal_list(feature_exprs)})[at] AS feature", "* EXCEPT (at)"
    )


def aggregate_by_category(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate by `feature`, `keys` and `category`, which is null for a missing value."""
    category_exprs = {name: as_category(name) for name in features}
    return aggregate_by_feature(
        df, category_exprs, "category", [*keys, "category"], *agg_exprs
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so every feature appears in reports even when the input is empty."""
    return df.union(
        df.sparkSession.sql(f"VALUES ({literal_list(None for _ in df.columns)})")
    )


def value_counts(
    datasets: dict[str, DataFrame], roles: Roles, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows by `keys`, feature and value, with one count column named after each dataset.

    Without `keys`, every feature has a row for missing values, even if its count is zero.
    """
    combined = union_all(
        df.selectExpr(
            *keys,
            *roles.features,
            *(f"{int(count_col == name)} AS {count_col}" for count_col in datasets),
        )
        for name, df in datasets.items()
    )
    combined = combined if keys else with_null_row(combined)
    count_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in datasets]
    parts = []
    if roles.numeric:
        numeric_exprs = {name: as_number(name) for name in roles.numeric}
        numeric_counts = aggregate_by_feature(
            combined, numeric_exprs, "value", [*keys, "value"], *count_exprs
        )
        parts.append(numeric_counts.selectExpr("*", "string(NULL) AS category"))
    if roles.categorical:
        category_counts = aggregate_by_category(
            combined, roles.categorical, keys, *count_exprs
        )
        parts.append(category_counts.selectExpr("*", "double(NULL) AS value"))
    return union_all(parts)


def unpivot_datasets(
    counts: DataFrame, datasets: Sequence[str], count_col: str = "n"
) -> DataFrame:
    """Unpivot the count columns in `datasets` into rows of `dataset` and `count_col`."""
    id_cols = [name for name in counts.columns if name not in datasets]
    return counts.unpivot(id_cols, list(datasets), "dataset", count_col)
