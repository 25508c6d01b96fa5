"""Evaluate registered models on the test set and promote those that pass the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.errors import MissingModel
from holdfast.models.model import Model
from holdfast.models.scoring import with_probability
from holdfast.operators import gates, metrics
from holdfast.operators.grouping import union_datasets
from holdfast.plans.outcome import JobResult, result_from_checks
from holdfast.schema import LABEL
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.registry import Registry
from holdfast.sources.tables import (
    load_repartitioned,
    create_local_df,
    collect_single_row,
    read_table,
    save,
)

METRICS_FILE = "metrics.json"
_RESULT_SCHEMA = (
    "version_no int, test_samples bigint, churn_rate double, test_auc double, test_f1 double, "
    "test_precision double, test_recall double, tp bigint, fp bigint, fn bigint, tn bigint, "
    "passed boolean, new_stage string, archived_versions array<int>"
)
_EMPTY_METRICS = {
    **dict.fromkeys(["test_samples", "tp", "fp", "fn", "tn"], 0),
    **dict.fromkeys(["test_f1", "test_precision", "test_recall"], 0.0),
    "passed": False,
}
_METRICS_SCHEMA = (
    "auc double, f1 double, churn_precision double, churn_recall double, "
    "min_probability double, max_probability double, saved_auc double"
)


def scored_test_set(spark: SparkSession, data: str, model: Model) -> DataFrame:
    """Load the test set from `data` and add the model's predicted `probability`."""
    return with_probability(
        model.fill_numbers(load_repartitioned(spark, data, "test_set")), model
    )


def _load_version_to_evaluate(
    registry: Registry, model_name: str, version_no: int | None
) -> tuple[dict, Model] | None:
    if version_no is None:
        return registry.load_candidate(model_name)
    if not (version := registry.find(model_name=model_name, version_no=version_no)):
        raise MissingModel(f"{model_name} has no version {version_no}")
    return version, registry.load(version)


def evaluate_and_promote(
    spark: SparkSession,
    data: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
    version_no: int | None = None,
) -> JobResult:
    """Evaluate a version (the candidate by default) and promote it if it passes the quality gate.

    Metrics, `confusion_matrix` and `class_report` are written whether or not it passes. Until a
    newer version is staged, a rerun evaluates the version already promoted, so it never rolls back.
    """
    candidate = _load_version_to_evaluate(
        registry, settings.serving.model_name, version_no
    )
    if not candidate:
        return JobResult(
            create_local_df(spark, [], _RESULT_SCHEMA), {"version_no": None}
        )
    (version, model), keys = candidate, ["model_name", "version_no"]
    scores_df = scored_test_set(spark, data, model)
    scores_df = scores_df.withColumns({key: lit(version[key]) for key in keys})
    metrics_df = save(metrics.classifier_metrics(scores_df, keys), out, "test_metrics")
    summary_df = metrics_df.selectExpr(
        "samples AS test_samples",
        "churn_rate",
        *metrics.split_metric_columns("test"),
        *("tp", "fp", "fn", "tn"),
        f"{gates.passes_gate(settings.gate)} AS passed",
    )
    test_metrics, *_ = run_concurrently(
        spark,
        lambda: collect_single_row(summary_df),
        lambda: save(
            metrics.unpivot_confusion_counts(metrics_df, keys), out, "confusion_matrix"
        ),
        lambda: save(metrics.class_report(metrics_df, keys), out, "class_report"),
    )
    report = {"version_no": version["version_no"], **(test_metrics or _EMPTY_METRICS)}
    files.write_json(spark, f"{out}/{METRICS_FILE}", report)
    if report["passed"]:
        promoted_df = registry.promote(metrics_df).filter(
            col("version_id") == version["version_id"]
        )
        archived_versions = collect_single_row(promoted_df)["replaced"] or []
        report |= {"new_stage": "Production", "archived_versions": archived_versions}
    else:
        report |= {"new_stage": version["stage"], "archived_versions": []}
    failure = (
        None if report["passed"] else f"version {version['version_no']} failed the gate"
    )
    return JobResult(create_local_df(spark, [report], _RESULT_SCHEMA), report, failure)


def _score_digest(scores_df: DataFrame) -> DataFrame:
    """Compute the min and max probability, plus a checksum to detect changes in any score."""
    return scores_df.selectExpr(
        "min(probability) AS min_probability",
        "max(probability) AS max_probability",
        "bit_xor(xxhash64(row_id, probability)) AS digest",
    )


def _recorded_auc(spark: SparkSession, out: str, version: dict) -> float | None:
    """Return this version's test AUC from the metrics file in `out`, or None if not recorded."""
    path = f"{out}/{METRICS_FILE}"
    saved_metrics = files.read_json(spark, path) if files.exists(spark, path) else {}
    return (
        saved_metrics.get("test_auc")
        if saved_metrics.get("version_no") == version["version_no"]
        else None
    )


def check_model(
    spark: SparkSession,
    data: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
    run_scores: str | None = None,
) -> JobResult:
    """Run the acceptance checks on the served model and write `model_checks`.

    The recomputed AUC must match that of the training run's test scores in `run_scores` or, if that
    table is not given, the AUC in the metrics file that evaluation wrote to `out`.
    """
    version = registry.served(settings.serving.model_name)
    if not version:
        raise MissingModel(f"no version of {settings.serving.model_name} is registered")
    scores = {"now": scored_test_set(spark, data, registry.load(version))}
    if run_scores:
        run_filter = (col("round_id") == version["round_id"]) & (
            col("split_name") == "test"
        )
        run_filter &= col("model_type") == version["model_type"]
        scores["saved"] = metrics.filter_valid_scores(
            read_table(spark, run_scores)
        ).filter(run_filter)

    def compute_metrics() -> dict[str, dict]:
        metrics_df = metrics.classifier_metrics(
            union_datasets(scores, [LABEL, "probability"]), ["dataset"]
        )
        return {row.dataset: row.asDict() for row in metrics_df.collect()}

    def compute_digest() -> dict:
        return collect_single_row(_score_digest(scores["now"]))

    metrics_by_dataset, first_digest, second_digest = run_concurrently(
        spark, compute_metrics, compute_digest, compute_digest
    )
    current_metrics = metrics_by_dataset.get("now") or dict.fromkeys(
        ["f1", "churn_precision", "churn_recall"], 0.0
    )
    run_auc = metrics_by_dataset.get("saved", {}).get("auc")
    saved_auc = run_auc if run_scores else _recorded_auc(spark, out, version)
    summary_df = create_local_df(
        spark,
        [current_metrics | first_digest | {"saved_auc": saved_auc}],
        _METRICS_SCHEMA,
    )
    result = result_from_checks(
        save(gates.model_checks(summary_df, settings.gate), out, "model_checks")
    )
    if first_digest != second_digest:
        return JobResult(
            result.table, result.report, "scoring twice gave different probabilities"
        )
    return result
