"""Data quality queries for the train, test and production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.features import DEFAULT_MEAN_CHARGE
from holdfast.operators import associations, quality
from holdfast.operators.counts import value_counts
from holdfast.plans.report import write_report
from holdfast.schema import DEFAULT_FEATURE_ROLES, CATEGORICAL, NUMERIC
from holdfast.sources.scratch import materialize, new_scratch_path
from holdfast.sources.tables import load, load_all, table_path
from holdfast.streaming.production import count_missing

_TABLES = ("train_set", "test_set", "live_set")
_COMPARED = ("train_set", "live_set")


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact counts, dispersion, quartiles and mode per table and numeric feature."""
    roles = DEFAULT_FEATURE_ROLES.only(NUMERIC)
    counts_df = materialize(value_counts(load_all(spark, folder, *_TABLES), roles))
    return quality.numeric_summary(counts_df, _TABLES, roles)


def numeric_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and distinct counts for numeric production features using sketches."""
    return quality.approximate_summary(load(spark, folder, "live_set"), NUMERIC)


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize missing, distinct and most frequent values per table and categorical feature."""
    roles = DEFAULT_FEATURE_ROLES.only(CATEGORICAL)
    counts_df = value_counts(load_all(spark, folder, *_TABLES), roles)
    return quality.categorical_summary(counts_df, _TABLES, roles)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values, duplicate rows, and empty, constant or duplicate features per table."""
    tables = load_all(spark, folder, *_TABLES)
    return quality.table_summaries(
        tables, value_counts(tables, DEFAULT_FEATURE_ROLES), DEFAULT_FEATURE_ROLES
    )


def numeric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for numeric pairs in training and production."""
    return associations.correlations(load_all(spark, folder, *_COMPARED), NUMERIC)


def categorical_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Cramer's V for all categorical feature pairs in training and production."""
    return associations.cramers_v(load_all(spark, folder, *_COMPARED), CATEGORICAL)


def feature_parity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each derived production feature's mismatch rate against the training formula."""
    return quality.derived_feature_parity(
        load(spark, folder, "live_set"), DEFAULT_MEAN_CHARGE
    )


def monitoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monitoring report comparing production with training, one metric per row."""
    paths = (table_path(folder, name) for name in _COMPARED)
    return write_report(spark, *paths, new_scratch_path(spark)).table


def stream_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stream production data and return the missing value rate per day and feature."""
    return count_missing(
        spark, table_path(folder, "live_set"), new_scratch_path(spark)
    ).table
