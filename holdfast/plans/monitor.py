"""Detect data drift between a current table and the reference table a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.errors import MissingInput
from holdfast.functions.values import truncate_to_week
from holdfast.operators import drift, quality, sampling
from holdfast.operators.cohorts import profile_tables
from holdfast.operators.counts import value_counts
from holdfast.operators.group_drift import drift_by_group
from holdfast.operators.population import skewed_customers
from holdfast.plans.outcome import JobResult
from holdfast.schema import Roles
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import (
    collect_single_row,
    read_table,
    save,
    overwrite_partitions,
    table_path,
)

SUMMARY_FILE = "drift_summary.json"
POPULATION = "skewed_customers"


def read_reference_and_current(
    spark: SparkSession, reference: str, current: str, settings: Settings
) -> tuple[dict[str, DataFrame], Roles]:
    """Return the full reference and current tables, and the roles of their common features."""
    datasets = {
        "reference": read_table(spark, reference),
        "current": read_table(spark, current),
    }
    roles = settings.features.only(datasets["reference"].columns).only(
        datasets["current"].columns
    )
    if not roles.features:
        raise MissingInput(f"{reference} and {current} have no feature in common")
    return datasets, roles


def _quick_sample(rows: DataFrame, sample_size: int, seed: int) -> DataFrame:
    if "record_id" in rows.columns:
        return sampling.sample_records(rows, "record_id", sample_size, seed)
    return sampling.sample_rows(rows, ", ".join(rows.columns), sample_size, seed)


def drift_failure_message(summary: dict) -> str | None:
    """Return the job failure message if dataset drift was detected, otherwise None."""
    message = f"{summary['drifted_features']} of {summary['total_features']} features have drifted"
    return message if summary["dataset_drift"] else None


def check_drift(
    spark: SparkSession,
    reference: str,
    current: str,
    out: str,
    settings: Settings = DEFAULTS,
    sample_rows: int | None = None,
) -> JobResult:
    """Write `feature_drift`, both tables' quality summaries and the drift summary; fail on drift.

    Each column is read once, and all outputs are derived from the same value counts. Set
    `sample_rows` for a quick check on a deterministic sample of the current table; the requested
    sample size is recorded in the summary.
    """
    datasets, roles = read_reference_and_current(spark, reference, current, settings)
    if sample_rows:
        datasets["current"] = _quick_sample(
            datasets["current"], sample_rows, settings.data.seed
        )
    counts_df = materialize(value_counts(datasets, roles))

    def evaluate_drift() -> tuple[DataFrame, dict]:
        scores_df = save(
            drift.feature_drift(counts_df, roles, settings.drift), out, "feature_drift"
        )
        return scores_df, collect_single_row(
            drift.summarize_dataset_drift(scores_df, settings.drift)
        )

    def write_quality_summary(feature_type: str, summary_fn) -> None:
        save(summary_fn(counts_df, drift.SIDES, roles), out, f"{feature_type}_summary")

    (feature_drift_df, summary), *_ = run_concurrently(
        spark,
        evaluate_drift,
        lambda: write_quality_summary("numeric", quality.numeric_summary),
        lambda: write_quality_summary("categorical", quality.categorical_summary),
    )
    summary_columns = {name: lit(summary[name]) for name in ("drift_share", "status")}
    summary |= {
        "sample_rows": sample_rows,
        "report_path": table_path(out, "feature_drift"),
        "timestamp": files.timestamp(),
    }
    files.write_json(spark, f"{out}/{SUMMARY_FILE}", summary)
    return JobResult(
        feature_drift_df.withColumns(summary_columns),
        summary,
        drift_failure_message(summary),
    )


def backfill_drift(
    spark: SparkSession,
    reference: str,
    current: str,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Compute drift per `seen_at` week in `current`; overwrite those `drift_history` partitions."""
    datasets, roles = read_reference_and_current(spark, reference, current, settings)
    if "seen_at" not in datasets["current"].columns:
        raise MissingInput(f"the table at {current} has no column seen_at")
    timestamped_df = datasets["current"].filter("seen_at IS NOT NULL")
    with_week_df = timestamped_df.selectExpr(
        "*", f"{truncate_to_week('seen_at')} AS week_start"
    )
    scores_df = drift_by_group(
        value_counts({"n": datasets["reference"]}, roles),
        value_counts({"n": with_week_df}, roles, ["week_start"]),
        ["week_start"],
        roles,
        settings.drift,
    )
    num_partitions = spark.sparkContext.defaultParallelism
    partitioned_df = scores_df.drop("record_count").repartition(
        num_partitions, "week_start"
    )
    return JobResult(
        overwrite_partitions(partitioned_df, out, "drift_history", "week_start")
    )


def generate_population(spark: SparkSession, out: str, rows: int = 500) -> JobResult:
    """Write `rows` synthetic customers with simulated drift to `skewed_customers`; profile them."""
    population_df = save(skewed_customers(spark, rows), out, POPULATION)
    profile = collect_single_row(profile_tables({POPULATION: population_df}))
    files.write_json(spark, f"{out}/{POPULATION}_profile.json", profile)
    return JobResult(population_df, profile)
