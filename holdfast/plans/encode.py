"""Standalone preprocessing jobs, for inspecting each step or training with external tools."""

from __future__ import annotations

from pyspark.sql import SparkSession

from holdfast.functions.literals import lookup
from holdfast.functions.values import all_finite
from holdfast.models.balancing import class_weights, oversample
from holdfast.models.encoding import (
    NO_SLOT,
    category_slots,
    fit_encoding,
    fit_scales,
    terms_table,
)
from holdfast.models.examples import encode_table
from holdfast.operators.cohorts import class_sizes
from holdfast.operators.grouping import union_datasets
from holdfast.plans.outcome import JobResult
from holdfast.schema import LABEL
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.tables import load, load_all, create_local_df, read_table, save

_BALANCE_SCHEMA = "churn int, row_count bigint, row_share double, class_weight double, rows_to_add bigint"


def standardize(
    spark: SparkSession, data: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Write the training means and standard deviations to `scales`; return both splits scaled."""
    tables = load_all(spark, data, "train_set", "test_set")
    scales = fit_scales(tables["train_set"], settings.features)
    save(terms_table(spark, scales), out, "scales")
    scaled_df = union_datasets(
        tables, ["row_id", *(f"{term.encoded} AS {term.feature}" for term in scales)]
    )
    return JobResult(scaled_df.limit(0) if tables["train_set"].isEmpty() else scaled_df)


def list_slots(
    spark: SparkSession, data: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Write each training category and its feature vector index to `category_slots`."""
    slots_df = category_slots(load(spark, data, "train_set"), settings.features)
    return JobResult(save(slots_df, out, "category_slots"))


def encode_records(
    spark: SparkSession, data: str, live: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Fit and save `encoding` on the training set, then encode live records to `live_vectors`.

    Records with a null or non-finite numeric feature are dropped.
    """
    roles = settings.features
    encoding = fit_encoding(load(spark, data, "train_set"), roles)
    save(terms_table(spark, encoding.slots), out, "encoding")
    columns = ["record_id", *roles.features]
    valid_df = (
        read_table(spark, live, columns)
        .select(columns)
        .filter(all_finite(roles.numeric))
    )
    encoded_df = valid_df.selectExpr("record_id", *encoding.columns).distinct()
    unknown_count_expr = (
        f"size(codes) - size(array_remove(codes, {NO_SLOT})) AS unknown_count"
    )
    vectors_df = encoded_df.selectExpr(
        "record_id", f"{encoding.dense()} AS features", unknown_count_expr
    )
    return JobResult(
        save(vectors_df, out, "live_vectors"), {"slots": len(encoding.slots)}
    )


def weigh_classes(spark: SparkSession, data: str, out: str) -> JobResult:
    """Add a balanced `class_weight` to each training row and write `weighted_train_set`."""
    train_df = load(spark, data, "train_set")
    class_counts = class_sizes(train_df)
    weights = class_weights(class_counts)
    weighted_df = train_df.selectExpr(
        "*", f"double({lookup(LABEL, weights)}) AS class_weight"
    )
    save(weighted_df, out, "weighted_train_set")
    class_stats = [
        {
            LABEL: label,
            "row_count": count,
            "row_share": count / sum(class_counts.values()),
            "class_weight": weights[label],
            "rows_to_add": max(class_counts.values()) - count,
        }
        for label, count in class_counts.items()
    ]
    return JobResult(
        create_local_df(spark, class_stats, _BALANCE_SCHEMA), {"classes": class_stats}
    )


def balance_classes(
    spark: SparkSession, data: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Encode the training set, oversample to equal class sizes and write `balanced_train_set`."""
    encoded = encode_table(load(spark, data, "train_set"), settings)
    oversampled_df = oversample(encoded.rows, encoded.class_sizes, settings.data)
    features_expr = (
        f"{encoded.encoding.dense('neighbour_codes', 'coalesce(gap, 0)')} AS features"
    )
    balanced_df = oversampled_df.selectExpr(
        "row_id",
        "copy_no > 0 AS is_synthetic",
        "neighbour_row_id",
        "gap",
        LABEL,
        features_expr,
    )
    return JobResult(save(balanced_df, out, "balanced_train_set"))
