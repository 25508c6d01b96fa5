"""Join helpers for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.literals import lookup
from holdfast.operators.grouping import aggregate
from holdfast.session import get_shuffle_partitions

BUCKETS_PER_PARTITION = 16


def join_groups(
    df: DataFrame, groups: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join group-level columns onto `df` using null-safe key equality."""
    renamed = groups.withColumnsRenamed({key: f"group_{key}" for key in join_keys})
    join_condition = expr(" AND ".join(f"{key} <=> group_{key}" for key in join_keys))
    return df.join(renamed, join_condition, "left").drop(
        *(f"group_{key}" for key in join_keys)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Left join `df` to a large `lookup_df` with one row per key, salting hot keys.

    A single scan counts rows in a fixed number of hash buckets. Buckets larger than an average
    partition are salted by `row_key`, and only those buckets of `lookup_df` are replicated.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_expr = f"pmod(xxhash64({', '.join(join_keys)}), {BUCKETS_PER_PARTITION * num_partitions})"
    bucket_sizes = dict(aggregate(df, [bucket_expr], "count(*)").collect())
    target_size = sum(bucket_sizes.values()) / num_partitions
    salt_counts = {
        bucket: math.ceil(size / target_size)
        for bucket, size in bucket_sizes.items()
        if size > target_size
    }
    if not salt_counts:
        return df.join(lookup_df, list(join_keys), "left")
    num_salts = lookup(bucket_expr, salt_counts, default=1)
    salted = df.selectExpr(
        "*", f"pmod(hash({', '.join(row_key)}), {num_salts}) AS salt"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS salt"
    )
    return salted.join(replicated, [*join_keys, "salt"], "left").drop("salt")
