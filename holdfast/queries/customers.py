"""Queries on the raw customer export, its deliveries, and the tables prepared from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, cohorts
from holdfast.operators.deliveries import LINE_KEY
from holdfast.plans import ingest, prepare
from holdfast.schema import DEFAULT_FEATURE_ROLES, EXPORT_TYPES
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import load, load_all, table_path
from holdfast.streaming.exports import prepare_deliveries


def prepare_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete subscriber rows with 23 features and a label, in a stratified 80/20 split."""
    export_path = table_path(folder, "subscribers")
    return prepare.prepare_data(spark, export_path, new_scratch_path(spark)).table


def cleaning_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize export cleaning: missing values, retained rows, churn rate and mean charge."""
    return cleaning.summarize_cleaning(
        cleaning.build_split_index(load(spark, folder, "subscribers"))
    )


def check_prepared_data(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine data quality checks that the train and test tables must pass before training."""
    return prepare.check_data(spark, folder, new_scratch_path(spark)).table


def ingest_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse deduplicated delivery lines into the 21 export columns, flagging malformed lines."""
    result = ingest.ingest_lines(
        spark, table_path(folder, "export_lines"), new_scratch_path(spark)
    )
    return result.table.select(*LINE_KEY, "status", *EXPORT_TYPES)


def merge_subscriber_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each customer across the export and its deliveries."""
    export_path = table_path(folder, "subscribers")
    lines_path = table_path(folder, "export_lines")
    return ingest.merge_deliveries(
        spark, export_path, lines_path, new_scratch_path(spark)
    ).table


def export_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per export column, and the rows dropped solely due to that column."""
    return cleaning.missing_counts(load(spark, folder, "subscribers"))


def audit_subscriber_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return export rows that cleaning drops, or retains but that would fail scoring validation."""
    result = ingest.audit_export(
        spark, table_path(folder, "subscribers"), new_scratch_path(spark)
    )
    return result.table.select(
        "row_id", "customer_id", "dropped", "missing_columns", "invalid_columns"
    )


def feature_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prepared tables' metadata, as used by training and serving."""
    output_dir = new_scratch_path(spark)
    train_df, test_df = load_all(spark, folder, "train_set", "test_set").values()
    prepare.write_metadata(train_df, test_df, output_dir, DEFAULT_FEATURE_ROLES)
    return prepare.read_metadata(spark, output_dir)


def split_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find data leakage: test rows that match a train row by ID or by identical inputs."""
    return cohorts.find_train_test_overlap(
        *load_all(spark, folder, "train_set", "test_set").values()
    )


def population_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare train, test and production customers on two means and four proportions."""
    return cohorts.profile_tables(
        load_all(spark, folder, "train_set", "test_set", "live_set")
    )


def churn_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute churn rate and lift per category for the train and test tables."""
    return cohorts.churn_by_category(
        load_all(spark, folder, "train_set", "test_set"), DEFAULT_FEATURE_ROLES
    )


def stream_prepare_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries and return the labelled feature rows for the next training run."""
    lines_path = table_path(folder, "export_lines")
    return prepare_deliveries(spark, lines_path, new_scratch_path(spark)).table
