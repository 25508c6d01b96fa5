"""Shared grouping and union helpers. All aggregations combine rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import literal, literal_list


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply `groupBy(...).agg(...)` with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_datasets(datasets: dict[str, DataFrame], columns: Iterable[str]) -> DataFrame:
    """Union the given columns of each dataset, tagging rows with their source name in `dataset`."""
    columns = list(columns)
    return union_all(
        df.selectExpr(f"{literal(name)} AS dataset", *columns)
        for name, df in datasets.items()
    )


def dataset_names(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return one row per `dataset` name, so empty datasets can still appear in reports."""
    spark = next(iter(datasets.values())).sparkSession
    return spark.sql(f"VALUES {literal_list(datasets)} AS tables(dataset)")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the latest record per key by `order_by`, with named aggregates over the key's rows.

    Uses an aggregate instead of a window, so each task shuffles only one row for a hot key.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in agg_exprs
    ]
    latest = aggregate(
        df,
        keys,
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS winner",
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
    )
    output_cols = dict.fromkeys([*df.columns, *agg_exprs])
    return latest.selectExpr(
        *(f"winner.{name}" if name in value_cols else name for name in output_cols)
    )
