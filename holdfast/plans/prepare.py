"""Build the train and test sets from the raw export and run data quality checks on them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning
from holdfast.operators.cohorts import build_cohort_metadata
from holdfast.operators.gates import data_checks
from holdfast.operators.grouping import union_all
from holdfast.operators.sampling import holdout_sizes, stratified_split
from holdfast.plans.outcome import JobResult, result_from_checks
from holdfast.schema import DERIVED, LABEL, Roles
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.exports import read_export
from holdfast.sources.scratch import cached, materialize
from holdfast.sources.tables import collect_single_row, read_table, save, table_path

SPLITS = ("train", "test")
METADATA_FILE = "feature_metadata.json"
METADATA_SCHEMA = (
    "numeric_features array<string>, categorical_features array<string>, "
    "all_features array<string>, target string, train_samples bigint, test_samples bigint, "
    "churn_rate_train double, mean_monthly double"
)


def write_metadata(
    train_df: DataFrame, test_df: DataFrame, out: str, roles: Roles
) -> dict:
    """Write the prepared cohort's metadata file to `out`, overwriting any existing one."""
    metadata = collect_single_row(build_cohort_metadata(train_df, test_df, roles))
    files.write_json(train_df.sparkSession, f"{out}/{METADATA_FILE}", metadata)
    return metadata


def read_metadata(spark: SparkSession, data: str) -> DataFrame:
    """Read the metadata file in `data` as a single-row DataFrame."""
    path = f"{data}/{METADATA_FILE}"
    files.require_path(spark, path, "feature metadata")
    return spark.read.json(path, METADATA_SCHEMA, multiLine=True, mode="FAILFAST")


def resolve_feature_roles(spark: SparkSession, data: str, roles: Roles) -> Roles:
    """Restrict `roles` to the features listed in the metadata file in `data`, if it exists."""
    path = f"{data}/{METADATA_FILE}"
    if not files.exists(spark, path):
        return roles
    metadata = files.read_json(spark, path)
    return roles.only(metadata["numeric_features"] + metadata["categorical_features"])


def prepare_data(
    spark: SparkSession, export: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Clean an export, derive features and write `train_set`, `test_set` and their metadata.

    The stratified split has exact class sizes and is applied as a filter, so customer rows are not
    shuffled. Both tables are written from a single cleaning pass over the export.
    """
    raw_df = read_export(spark, export)
    split_index_df = materialize(cleaning.build_split_index(raw_df))
    cleaning_stats = collect_single_row(cleaning.summarize_cleaning(split_index_df))
    class_counts = {
        0: cleaning_stats["kept_rows"] - cleaning_stats["churners"],
        1: cleaning_stats["churners"],
    }
    test_counts = holdout_sizes(
        {label: n for label, n in class_counts.items() if n}, settings.data.test_share
    )
    split_expr = stratified_split(
        split_index_df.filter("gaps = 0"), test_counts, settings.data.seed
    )
    prepared_df = cleaning.prepare_rows(
        raw_df, ["row_id"], cleaning_stats["mean_charge"] or 0.0
    )

    def write_split(split: str) -> DataFrame:
        return save(
            prepared_df.filter(f"{split_expr} = '{split}'"), out, f"{split}_set"
        )

    with cached(prepared_df):
        split_dfs = run_concurrently(
            spark, *(partial(write_split, split) for split in SPLITS)
        )
    metadata = write_metadata(*split_dfs, out, settings.features)
    report = cleaning_stats | {
        "train_samples": metadata["train_samples"],
        "test_samples": metadata["test_samples"],
        "churn_rate_train": metadata["churn_rate_train"],
        "churn_rate_test": (
            test_counts.get(1, 0) / metadata["test_samples"] if test_counts else None
        ),
    }
    files.write_json(spark, f"{out}/preparation_report.json", report)
    tagged_dfs = (
        df.selectExpr("*", f"'{split}' AS split_name")
        for split, df in zip(SPLITS, split_dfs)
    )
    return JobResult(union_all(tagged_dfs), report)


def check_data(
    spark: SparkSession, data: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Run data quality checks on the train and test sets in `data` and write `data_checks`."""
    train_df, test_df = (
        read_table(spark, table_path(data, f"{split}_set"), [LABEL, *DERIVED])
        for split in SPLITS
    )
    checks_df = data_checks(train_df, test_df, settings.data.test_share)
    return result_from_checks(save(checks_df, out, "data_checks"))
