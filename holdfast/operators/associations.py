"""Exact measures of association between features: Pearson, Spearman and Cramer's V."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from holdfast.functions.literals import literal, literal_list, stack
from holdfast.functions.values import all_finite, as_category
from holdfast.operators.drift import root
from holdfast.operators.grouping import (
    aggregate,
    dataset_names,
    union_datasets,
    union_all,
)
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import running_totals
from holdfast.sources.scratch import materialize

# Broadcast a feature's ranks up to this many distinct values; use a shuffle join above that.
MAX_BROADCAST_RANKS = 500_000


def _with_ranks(
    df: DataFrame, features: Sequence[str], max_broadcast: int
) -> DataFrame:
    """Add `<name>_rank` and `<name>_value` for each feature, both mean-centred per dataset."""
    keys = ["dataset", "feature"]
    values_df = df.unpivot(["dataset", "n"], list(features), "feature", "value")
    counts_df = aggregate(
        values_df, [*keys, "value"], "sum(n) AS n", "sum(n * value) AS mass"
    )
    ranks_df = materialize(
        running_totals(materialize(counts_df), keys, "value", ["n", "mass"]).selectExpr(
            *keys,
            "value",
            "n_through - (n + n_total) / 2 AS centred_rank",
            "value - mass_total / n_total AS centred_value",
        )
    )
    cardinalities = dict(ranks_df.groupBy("feature").count().collect())
    # Run shuffle joins first, so that their scans for hot keys read a materialised `df`.
    for name in sorted(features, key=lambda name: -cardinalities.get(name, 0)):
        lookup_df = ranks_df.filter(col("feature") == name).selectExpr(
            "dataset",
            f"value AS {name}",
            f"centred_rank AS {name}_rank",
            f"centred_value AS {name}_value",
        )
        if cardinalities.get(name, 0) <= max_broadcast:
            df = df.join(broadcast(lookup_df), ["dataset", name])
        else:
            df = materialize(salted_join(df, lookup_df, ["dataset", name], features))
    return df


def correlations(
    tables: dict[str, DataFrame],
    features: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_RANKS,
) -> DataFrame:
    """Compute Pearson and Spearman per table and feature pair, on rows with all features finite."""
    features = sorted(features)
    complete_df = union_datasets(
        tables, [f"double({name}) AS {name}" for name in features]
    ).filter(all_finite(features))
    counts_df = materialize(
        aggregate(complete_df, ["dataset", *features], "count(*) AS n")
    )
    sums_df = aggregate(
        union_all(
            [_with_ranks(counts_df, features, max_broadcast), dataset_names(tables)]
        ),
        ["dataset"],
        "coalesce(sum(n), 0) AS row_count",
        *(
            f"sum(n * {a}_{kind} * {b}_{kind}) AS {kind}_{a}_{b}"
            for a, b in combinations_with_replacement(features, 2)
            for kind in ("value", "rank")
        ),
    )

    def correlation_expr(kind: str, a: str, b: str) -> str:
        # The centred ranks of a constant feature are exactly zero; its centred values need not be.
        has_variance = f"rank_{a}_{a} > 0 AND rank_{b}_{b} > 0"
        denominator = f"sqrt({kind}_{a}_{a}) * sqrt({kind}_{b}_{b})"
        return f"CASE WHEN {has_variance} THEN try_divide({kind}_{a}_{b}, {denominator}) END"

    pairs = [
        (
            literal(a),
            literal(b),
            "row_count",
            correlation_expr("value", a, b),
            correlation_expr("rank", a, b),
        )
        for a, b in combinations(features, 2)
    ]
    return sums_df.selectExpr(
        "dataset", stack(pairs, "feature_a, feature_b, row_count, pearson, spearman")
    )


def cramers_v(tables: dict[str, DataFrame], features: Sequence[str]) -> DataFrame:
    """Compute Cramer's V per table and categorical feature pair, on rows where both are non-null.

    Rows are pre-aggregated by their full combination of categories. There are far fewer
    combinations than rows, and only those are exploded into each pair's contingency table.
    """
    features = sorted(features)
    categories_df = union_datasets(
        tables, [f"{as_category(name)} AS {name}" for name in features]
    )
    counts_df = aggregate(
        categories_df, ["dataset", *features], "count(*) AS n"
    ).selectExpr("dataset", "n", f"array({', '.join(features)}) AS profile")
    index_pairs = ", ".join(
        f"({a}, {b})" for a, b in combinations(range(len(features)), 2)
    )
    explode_pairs = f"inline(array({index_pairs})) AS (a, b)"
    pair_keys = ["dataset", "a", "b"]
    exploded_df = counts_df.selectExpr("*", explode_pairs).selectExpr(
        *pair_keys, "profile[a] AS value_a", "profile[b] AS value_b", "n"
    )
    contingency_df = materialize(
        aggregate(
            exploded_df.dropna(), [*pair_keys, "value_a", "value_b"], "sum(n) AS n"
        )
    )
    joined_df = contingency_df
    for side in "ab":
        marginal_keys = [*pair_keys, f"value_{side}"]
        marginals_df = aggregate(contingency_df, marginal_keys, f"sum(n) AS n_{side}")
        joined_df = salted_join(
            joined_df, marginals_df, marginal_keys, ["value_a", "value_b"]
        )
    # Cell counts divided by their marginal sum to one per value, so the total is the distinct count.
    totals_df = aggregate(
        union_all(
            [joined_df, dataset_names(tables).selectExpr("dataset", explode_pairs)]
        ),
        pair_keys,
        "coalesce(sum(n), 0) AS row_count",
        "sum(n / n_a * n / n_b) - 1 AS phi_squared",
        "rint(least(sum(n / n_a), sum(n / n_b))) AS fewer_values",
    )
    return totals_df.selectExpr(
        "dataset",
        *(
            f"array({literal_list(features)})[{side}] AS feature_{side}"
            for side in "ab"
        ),
        "row_count",
        f"{root('try_divide(phi_squared, fewer_values - 1)')} AS cramers_v",
    )
