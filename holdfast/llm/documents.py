"""Document keys and helpers for joining per-document results back to the full rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, isnull, struct, xxhash64


def document_key() -> Column:
    """Build the composite document key, which sorts by id (nulls last), then by text hash."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("digest"),
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, evaluating the struct once."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join (document, finding) rows onto `docs` as `output_col`; null where unmatched."""
    join_key = temp_column_name()
    keyed_findings = findings.select(
        col("document").alias(join_key), col("finding").alias(output_col)
    )
    return (
        docs.drop(output_col)
        .join(keyed_findings, document_key() == col(join_key), "left")
        .drop(join_key)
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """True if the id string's CRC-32 modulo `num_folds` equals `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
