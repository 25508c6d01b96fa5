"""Exact running totals over groups of any size.

ROC AUC, quantiles, ranks and distribution distances all need cumulative counts in value order. A
window over a whole group would run in a single task. Instead, values are range-partitioned into
slices of roughly equal size, windows run within each slice, and only one row per slice is sorted at
group level. The slice boundaries affect load balancing but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.functions.literals import literal_list
from holdfast.operators.grouping import aggregate, union_all
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 10


def uniform_boundaries(spark: SparkSession) -> list[float]:
    """Return boundaries that split 0..1 into a few equal-width slices per shuffle partition."""
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    return [i / num_slices for i in range(1, num_slices)]


def quantile_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Return boundaries that split rows into slices of roughly equal size, even for skewed values.

    They are estimated from a sample whose size scales with the slice count, not the row count.
    """
    sample_size = (
        SAMPLES_PER_SLICE
        * SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    sample = df.select(value_col).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    return sorted(float(row[0]) for row in sample.collect())[::SAMPLES_PER_SLICE]


def with_slice(df: DataFrame, value_col: str, boundaries: Sequence[float]) -> DataFrame:
    """Add `slice`, a bucket index that is non-decreasing in `value_col`."""
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return Bucketizer(splits=splits, inputCol=value_col, outputCol="slice").transform(
        df
    )


def over(keys: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build a SQL window clause. The default frame ends at the current row and includes ties."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weights: Sequence[str],
    boundaries: Sequence[float] | None = None,
    rising: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums of `weights` per `keys`, ordered by the double column `value_col`.

    For each weight, adds `<weight>_through`, its sum over rows at or below the current value, and
    `<weight>_total`. For `value_col` and each `rising` column, which must be non-decreasing in
    `value_col`, adds `<column>_before`: the previous row's value, or null for the first row.

    `df` is scanned more than once, so it should be materialised. Equal values should be
    pre-aggregated into one row because they cannot be split across slices.
    """
    sliced = with_slice(
        df,
        value_col,
        quantile_boundaries(df, value_col) if boundaries is None else boundaries,
    )
    slice_keys, rising = [*keys, "slice"], [value_col, *rising]
    slice_totals = aggregate(
        sliced,
        slice_keys,
        *(f"max({c}) AS {c}" for c in rising),
        *(f"sum({w}) AS {w}" for w in weights),
    )
    preceding_window = over(
        keys, "slice", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    group_window = over(
        keys, "slice", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    # Start each slice with an offset row that aggregates all preceding slices, to avoid a join.
    offsets = slice_totals.selectExpr(
        *slice_keys,
        "true AS opens_slice",
        *(f"max({c}) {preceding_window} AS {c}" for c in rising),
        *(f"sum({w}) {preceding_window} AS {w}" for w in weights),
        *(f"sum({w}) {group_window} AS {w}_total" for w in weights),
    )
    running_window = over(slice_keys, value_col)
    return (
        union_all([sliced, offsets])
        .selectExpr(
            *df.columns,
            "opens_slice",
            *(f"lag({c}) {running_window} AS {c}_before" for c in rising),
            *(f"sum({w}) {running_window} AS {w}_through" for w in weights),
            *(f"first({w}_total) {running_window} AS {w}_total" for w in weights),
        )
        .filter("opens_slice IS NULL")
        .drop("opens_slice")
    )


def with_row_index(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based row index `place` in `order_by` order, and the row count.

    Rows are range-partitioned and sorted; only per-partition counts are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*map(expr, order_by)).selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    partitions = sorted(
        aggregate(sorted_df, ["part"], "min(serial)", "count(*)").collect()
    )
    starts = list(accumulate((size for _, _, size in partitions), initial=0))
    offsets = {
        pid: start - min_id for (pid, min_id, _), start in zip(partitions, starts)
    }
    offsets_sql = literal_list(
        offsets.get(pid, 0) for pid in range(max(offsets, default=0) + 1)
    )
    return (
        sorted_df.selectExpr(
            *df.columns, f"serial + array({offsets_sql})[part] AS place"
        ),
        starts[-1],
    )
