"""Encoded, class-balanced training examples."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import ArrayType

from holdfast.errors import HoldfastError
from holdfast.functions.draws import draw
from holdfast.functions.literals import lookup
from holdfast.models.balancing import (
    class_weights,
    oversample,
    format_original_rows,
    synthetic_count,
)
from holdfast.models.batches import to_matrix
from holdfast.models.encoding import NO_SLOT, Encoding, fit_encoding
from holdfast.operators.cohorts import class_sizes
from holdfast.schema import LABEL
from holdfast.session import run_concurrently
from holdfast.settings import DataSettings, Settings
from holdfast.sources.scratch import materialize

BALANCING_METHODS = ("none", "class_weights", "smote")
# Training makes many passes: partitions must amortise task startup yet still fit in memory.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class EncodedTable:
    """Encoded training data (row_id, label, `numbers` and `codes`) with its fitted encoding."""

    rows: DataFrame
    encoding: Encoding
    class_sizes: dict[int, int]


@dataclass(frozen=True)
class Examples:
    """`size` materialised rows in the `oversample` format, with a `weight` and a random `key`."""

    rows: DataFrame
    encoding: Encoding
    size: int


def encode_table(train_df: DataFrame, settings: Settings) -> EncodedTable:
    """Fit and apply an encoding for the configured features present in the training data."""
    roles = settings.features.only(train_df.columns)
    encoding, class_counts = run_concurrently(
        train_df.sparkSession,
        lambda: fit_encoding(train_df, roles),
        lambda: class_sizes(train_df),
    )
    encoded_df = train_df.selectExpr("row_id", LABEL, *encoding.columns)
    return EncodedTable(encoded_df, encoding, class_counts)


def balance_examples(
    table: EncodedTable, method: str, settings: DataSettings
) -> Examples:
    """Apply one of `BALANCING_METHODS`, then repartition and materialise for repeated passes."""
    class_counts = table.class_sizes
    if set(class_counts) != {0, 1}:
        raise HoldfastError(
            "training needs both customers who left and customers who stayed"
        )
    num_rows = sum(class_counts.values())
    df = format_original_rows(table.rows)
    weight = "1D"
    if method == "smote":
        num_rows += synthetic_count(class_counts)
        df = oversample(table.rows, class_counts, settings)
    elif method == "class_weights":
        weight = lookup(LABEL, class_weights(class_counts))
    key = draw("row_id, copy_no", settings.seed, "example")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(num_rows / MAX_ROWS_PER_TASK)
    max_partitions = math.ceil(num_rows / MIN_ROWS_PER_TASK)
    num_partitions = min(max(parallelism, min_partitions), max_partitions)
    input_cols = ("numbers", "codes", "neighbour_codes", "coalesce(gap, 0) AS gap")
    keyed_df = df.selectExpr(*input_cols, LABEL, f"{weight} AS weight", f"{key} AS key")
    partitioned_df = keyed_df.repartition(num_partitions, "key").sortWithinPartitions(
        "key"
    )
    return Examples(materialize(partitioned_df), table.encoding, num_rows)


def dense_inputs(batch: pa.RecordBatch | pa.Table, slots: int) -> np.ndarray:
    """Build a dense feature matrix with a trailing column of ones for the intercept."""
    numbers = to_matrix(batch["numbers"])
    gap = batch["gap"].to_numpy()[:, None]
    features = np.zeros((batch.num_rows, slots + 1))
    row_idx = np.arange(batch.num_rows)[:, None]
    features[:, : numbers.shape[1]] = numbers
    features[row_idx, to_matrix(batch["codes"])] = 1 - gap
    features[row_idx, to_matrix(batch["neighbour_codes"])] += gap
    features[:, -1] = 1
    return features


def sparse_vector(encoding: Encoding) -> Column:
    """Build a sparse Spark ML vector column. Parsing JSON is the only way that avoids a UDF."""
    format_entry = "named_struct('slot', {}, 'amount', {})".format
    one_hot = format_entry("a", "1D")
    interpolated = f"{format_entry('a', '1 - gap')}, {format_entry('b', 'gap')}"
    feature_entries = f"if(a = b, array({one_hot}), array({interpolated}))"
    entries = f"sort_array(flatten(zip_with(codes, neighbour_codes, (a, b) -> {feature_entries})))"
    valid_entries = f"filter({entries}, entry -> entry.slot != {NO_SLOT})"
    fields = (
        f"0 AS type, {len(encoding.slots)} AS size, "
        f"transform(numbers, (number, slot) -> slot) || {valid_entries}.slot AS indices, "
        f"numbers || {valid_entries}.amount AS values"
    )
    return from_json(expr(f"to_json(array(struct({fields})))"), ArrayType(VectorUDT()))[
        0
    ]
