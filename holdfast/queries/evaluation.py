"""Queries that evaluate training runs and registered models and manage stage transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, bround, lit, size

from holdfast.models.scoring import loss_by_round, metrics_by_model
from holdfast.operators import gates, metrics, versions
from holdfast.operators.cohorts import build_cohort_metadata
from holdfast.operators.versions import RUN_KEY
from holdfast.plans import evaluate, past_runs
from holdfast.plans.past_runs import RUN_SPLIT_KEY
from holdfast.schema import DEFAULT_FEATURE_ROLES, CATEGORICAL
from holdfast.settings import DEFAULTS
from holdfast.sources.registry import MAX_VERSIONS, Registry, create_scratch_registry
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import (
    collect_bounded,
    load,
    load_all,
    load_repartitioned,
    create_local_df,
    table_path,
)

_MODEL_NAME = DEFAULTS.serving.model_name


def _run_scores_path(folder: str) -> str:
    return table_path(folder, "run_scores")


def _read_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    return past_runs.read_scores(spark, _run_scores_path(folder)).filter(
        "split_name = 'test'"
    )


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact AUC, F1, precision and recall for each training run and split."""
    metrics_df = past_runs.log_run_metrics(
        spark, _run_scores_path(folder), new_scratch_path(spark)
    ).table
    return metrics_df.drop("tp", "fp", "fn", "tn")


def run_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate AUC to within 0.003 for each run and split in a single scan, without ranking."""
    return metrics.approximate_auc(
        past_runs.read_scores(spark, _run_scores_path(folder)), RUN_SPLIT_KEY
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual versus predicted churn counts for each run's test split."""
    return metrics.unpivot_confusion_counts(
        metrics.confusion_counts(_read_test_scores(spark, folder), RUN_KEY), RUN_KEY
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's per-class test precision, recall and F1, plus accuracy and averages."""
    return metrics.class_report(
        metrics.confusion_counts(_read_test_scores(spark, folder), RUN_KEY), RUN_KEY
    )


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's true and false positives at decision thresholds from 0 to 100%."""
    return metrics.cutoff_curve(_read_test_scores(spark, folder), RUN_KEY)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the four quality thresholds and return one row per run and check."""
    return past_runs.gate_runs(
        spark, _run_scores_path(folder), new_scratch_path(spark)
    ).table


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Select each round's best run by train AUC, with the best by test AUC for comparison."""
    scores_df = past_runs.read_scores(spark, _run_scores_path(folder))
    return versions.select_best_runs(
        metrics.classifier_metrics(scores_df, RUN_SPLIT_KEY)
    )


def register_round_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the best run of each unregistered round and return the updated registry."""
    registry = create_scratch_registry(spark, folder)
    result = past_runs.register_winners(spark, _run_scores_path(folder), registry)
    return result.table.select(
        "model_name", "version_no", "stage", "model_type", "round_id", "is_new"
    )


def promote_staged_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality gate to staged versions and return every version's old and new stage."""
    registry = create_scratch_registry(spark, folder)
    result = past_runs.promote_staged(spark, _run_scores_path(folder), registry)
    return result.table.selectExpr(
        "version_id",
        "model_name",
        "version_no",
        "old_stage",
        "stage AS new_stage",
        "description",
    )


def resolve_served_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served version for each model name and whether it is a fallback."""
    return versions.served_versions(Registry(spark, folder).versions()).select(
        *(
            "model_name",
            "version_id",
            "version_no",
            "stage",
            "model_type",
            "model_source",
        ),
        *("latest_version_no", "candidate_version_no"),
    )


def served_model_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served version, whether it is a fallback, and train and test set metadata."""
    version = Registry(spark, folder).served(_MODEL_NAME) or {}
    model_source = "registry" if version.get("stage") == "Production" else "local"
    tables = load_all(spark, folder, "train_set", "test_set")
    return build_cohort_metadata(*tables.values(), DEFAULT_FEATURE_ROLES).select(
        lit(_MODEL_NAME).alias("model_name"),
        lit(version.get("version_no")).cast("int").alias("version_no"),
        *(
            lit(version.get(name)).cast("string").alias(name)
            for name in ("stage", "model_type")
        ),
        lit(model_source).alias("model_source"),
        size("all_features").alias("feature_count"),
        *("train_samples", "test_samples"),
        bround("churn_rate_train", 4).alias("churn_rate_train"),
    )


def evaluate_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the staged model on the test set and return its metrics and resulting stage."""
    registry = create_scratch_registry(spark, folder)
    return evaluate.evaluate_and_promote(
        spark, folder, registry, new_scratch_path(spark)
    ).table


def check_served_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run seven acceptance checks on the served model; return no rows if none is registered."""
    registry = Registry(spark, folder)
    output_path = new_scratch_path(spark)
    if not registry.served(_MODEL_NAME):
        return create_local_df(
            spark, [], "check_name string, observed double, passed boolean"
        )
    return evaluate.check_model(
        spark, folder, registry, output_path, run_scores=_run_scores_path(folder)
    ).table


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the served model's test metrics per category to find underperforming segments."""
    registry = Registry(spark, folder)
    if version := registry.served(_MODEL_NAME):
        scores_df = evaluate.scored_test_set(spark, folder, registry.load(version))
    else:
        scores_df = (
            load(spark, folder, "test_set")
            .limit(0)
            .selectExpr("*", "0D AS probability")
        )
    return metrics.category_metrics(scores_df, CATEGORICAL).selectExpr(
        *("feature", "category", "samples AS test_samples", "tp + fn AS churners"),
        *metrics.split_metric_columns("test"),
    )


def backtest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every registered version on the current test set and apply the quality gate."""
    registry = Registry(spark, folder)
    version_rows = collect_bounded(registry.versions(), MAX_VERSIONS, "model versions")
    test_df = load_repartitioned(spark, folder, "test_set")
    metrics_df = metrics_by_model(
        test_df, registry.load_all(version_rows), "version_id"
    )
    return metrics_df.join(broadcast(registry.versions()), "version_id").selectExpr(
        *("bigint(version_id) AS version_id", "model_name", "version_no", "stage"),
        "samples AS test_samples",
        *metrics.split_metric_columns("test"),
        f"{gates.passes_gate(DEFAULTS.gate)} AS passed",
    )


def boosting_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the staged model's train and test log loss after each boosting round."""
    registry = Registry(spark, folder)
    version = registry.candidate(_MODEL_NAME)
    model = version and registry.load(version)
    if not model or model.trees is None:
        return create_local_df(
            spark, [], "tree_no int, train_log_loss double, test_log_loss double"
        )
    tables = {
        split: load_repartitioned(spark, folder, f"{split}_set")
        for split in ("train", "test")
    }
    return loss_by_round(tables, model)
