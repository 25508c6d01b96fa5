"""Skew-tolerant joins between rows and per-key lookup tables.

Rows are salted, and the lookup table records the salts seen for each key. Each lookup row is
replicated only to those salts, so hot keys are spread across many tasks at no cost to rare keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
)

SALTS = 512
BROADCAST_BYTES = 32 * 2**20


def add_salt(rows: DataFrame, *spread_by: str | Column) -> DataFrame:
    """Add a `salt` column by hashing the `spread_by` columns, which should vary within a key."""
    return rows.withColumn("salt", pmod(F.hash(*spread_by), lit(SALTS)))


def aggregate_salted(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate salted rows by `key`, collecting each key's distinct salts in `salts`."""
    return rows.groupBy(key).agg(collect_set("salt").alias("salts"), *aggregates)


def join_salted_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join salted rows to their (possibly filtered) summary. The join is null-safe."""
    replicated = summary.withColumn("salts", explode("salts")).withColumnRenamed(
        key, "summary_key"
    )
    join_condition = col(key).eqNullSafe(col("summary_key")) & (
        col("salt") == col("salts")
    )
    return rows.join(replicated, join_condition).drop("summary_key", "salt", "salts")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialised DataFrame is small enough to broadcast, by its JSON size."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str | Column
) -> DataFrame:
    """Inner join rows to a materialised lookup table: broadcast if small, otherwise salted."""
    renamed = lookup.withColumnRenamed(key, "table_key")
    join_condition = col(key).eqNullSafe(col("table_key"))
    if fits_broadcast(lookup):
        return rows.join(broadcast(renamed), join_condition).drop("table_key")
    salted = add_salt(rows, spread_by)
    return join_salted_summary(
        salted,
        aggregate_salted(salted, key).join(renamed, join_condition).drop("table_key"),
        key,
    )
