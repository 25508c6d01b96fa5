"""Status reports on previous job outputs: the served model, runs, metrics and drift results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.evaluate import METRICS_FILE
from holdfast.plans.monitor import SUMMARY_FILE, drift_failure_message
from holdfast.plans.outcome import JobResult
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.registry import Registry
from holdfast.sources.run_log import read_runs


def _read_json_document(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    content = files.read_json(spark, path)
    return spark.read.json(path, multiLine=True), content


def show_model(
    spark: SparkSession, registry: Registry, settings: Settings = DEFAULTS
) -> JobResult:
    """Report the served and candidate model versions; fail if there is no model to serve."""
    model_name = settings.serving.model_name
    report = {
        "served": registry.served(model_name),
        "candidate": registry.candidate(model_name),
        "has_fallback": files.exists(spark, registry.fallback_path),
    }
    can_serve = report["served"] or report["has_fallback"]
    failure = None if can_serve else f"there is no model to serve as {model_name}"
    return JobResult(registry.matching(model_name=model_name), report, failure)


def show_runs(spark: SparkSession, results: str, last: int = 1000) -> JobResult:
    """Report the most recent training runs with their settings and metrics, oldest first."""
    runs_df = read_runs(spark, results)
    latest_df = runs_df.orderBy(
        "logged_at", "run_id", "model_type", ascending=False
    ).limit(last)
    runs = [
        run | {"settings": dict(run["settings"]), "metrics": dict(run["metrics"])}
        for run in reversed(latest_df.toArrow().to_pylist())
    ]
    return JobResult(runs_df, {"runs": runs})


def show_metrics(spark: SparkSession, results: str) -> JobResult:
    """Report the test metrics of the latest evaluation."""
    return JobResult(*_read_json_document(spark, f"{results}/{METRICS_FILE}"))


def show_drift(spark: SparkSession, results: str) -> JobResult:
    """Report the result of the latest drift check; fail if drift was detected."""
    summary_df, summary = _read_json_document(spark, f"{results}/{SUMMARY_FILE}")
    return JobResult(summary_df, summary, drift_failure_message(summary))
