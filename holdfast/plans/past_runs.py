"""Jobs that use saved training run scores to log metrics and gate, register and promote models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.errors import MissingModel
from holdfast.models.model import load_model
from holdfast.operators import gates
from holdfast.operators.metrics import classifier_metrics, filter_valid_scores
from holdfast.operators.versions import RUN_KEY, candidate_versions, select_best_runs
from holdfast.plans.outcome import JobResult
from holdfast.schema import LABEL
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.commits import UpsertTable
from holdfast.sources.registry import MAX_VERSIONS, Registry
from holdfast.sources.tables import collect_bounded, create_local_df, read_table, save

RUN_SPLIT_KEY = [*RUN_KEY, "split_name"]


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of run scores, keeping only valid rows."""
    return filter_valid_scores(
        read_table(spark, path, [*RUN_SPLIT_KEY, LABEL, "probability"])
    )


def _collect_round_ids(versions_df: DataFrame) -> list[int]:
    """Collect the versions' distinct round IDs into a list for use in a scan filter."""
    rows = collect_bounded(
        versions_df.select("round_id").dropna(), MAX_VERSIONS, "model versions"
    )
    return sorted({row["round_id"] for row in rows})


def log_run_metrics(spark: SparkSession, run_scores: str, out: str) -> JobResult:
    """Upsert the exact metrics of every run and split into `run_metrics`."""
    table = UpsertTable(spark, f"{out}/run_metrics", RUN_SPLIT_KEY)
    table.upsert(classifier_metrics(read_scores(spark, run_scores), RUN_SPLIT_KEY))
    return JobResult(table.read())


def gate_runs(
    spark: SparkSession, run_scores: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Check every run against each quality threshold and write `gate_results`."""
    metrics_df = classifier_metrics(read_scores(spark, run_scores), RUN_SPLIT_KEY)
    return JobResult(
        save(gates.run_checks(metrics_df, RUN_KEY, settings.gate), out, "gate_results")
    )


def _build_registry_entry(spark: SparkSession, run: dict, models: str) -> dict:
    """Build a registry entry for a run. The intercept defaults to 0 if no model is saved yet."""
    location = f"{models}/round-{run['round_id']}/{run['model_type']}"
    try:
        intercept = load_model(spark, location).intercept
    except MissingModel:
        intercept = 0.0
    return run | {"location": location, "intercept": intercept}


def register_winners(
    spark: SparkSession,
    run_scores: str,
    registry: Registry,
    settings: Settings = DEFAULTS,
    models: str | None = None,
) -> JobResult:
    """Stage the best run of each unregistered round if it passes the training gate.

    Each version points to `round-ID/MODEL_TYPE` under `models`, which defaults to the registry's
    model directory. Evaluation and serving skip the version until a model is saved there.
    """
    is_unregistered = ~col("round_id").isin(_collect_round_ids(registry.versions()))
    scores_df = (
        read_scores(spark, run_scores)
        .filter("split_name = 'train'")
        .filter(is_unregistered)
    )
    best_runs_df = select_best_runs(classifier_metrics(scores_df, RUN_SPLIT_KEY))
    passed_df = best_runs_df.filter(
        col("train_auc") >= settings.gate.min_auc
    ).selectExpr("round_id", "best_model AS model_type")
    models_dir = files.qualify_path(spark, models or f"{registry.path}/models")
    runs = collect_bounded(passed_df, MAX_VERSIONS, "rounds to register")
    schema = "round_id bigint, model_type string, location string, intercept double"
    entries_df = create_local_df(
        spark, (_build_registry_entry(spark, run, models_dir) for run in runs), schema
    )
    return JobResult(registry.stage(entries_df, settings.serving.model_name))


def promote_staged(
    spark: SparkSession,
    run_scores: str,
    registry: Registry,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """For each model name, promote the latest staged version whose test scores pass the gate.

    Rerunning is a no-op until a newer version is staged.
    """
    candidates_df = candidate_versions(registry.versions())
    is_candidate_round = col("round_id").isin(_collect_round_ids(candidates_df))
    scores_df = (
        read_scores(spark, run_scores)
        .filter("split_name = 'test'")
        .filter(is_candidate_round)
    )
    passed_df = classifier_metrics(scores_df, RUN_KEY).filter(
        gates.passes_gate(settings.gate)
    )
    return JobResult(registry.promote(candidates_df.join(passed_df, RUN_KEY)))
