"""Retraining pipeline from raw export to promoted model: prepare, train and evaluate.

Each stage runs at most once and, on completion, writes a checkpoint with a digest of its inputs and
settings. Later runs skip stages whose checkpoint is still valid, so the pipeline resumes after an
interruption and is a no-op if nothing has changed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from holdfast.errors import MissingInput
from holdfast.operators import cleaning, deliveries
from holdfast.operators.ordering import with_row_index
from holdfast.plans.evaluate import METRICS_FILE, evaluate_and_promote
from holdfast.plans.monitor import check_drift
from holdfast.plans.outcome import JobResult
from holdfast.plans.prepare import METADATA_FILE, prepare_data
from holdfast.plans.train import train_and_register, training_settings
from holdfast.schema import EXPORT_TYPES
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.exports import read_export
from holdfast.sources.registry import Registry
from holdfast.sources.tables import (
    fingerprint,
    create_local_df,
    collect_single_row,
    read_table,
    save,
    table_path,
)

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "train_samples bigint, test_samples bigint, churn_rate double, best_model string, "
    "train_auc double, test_auc double, test_f1 double, test_precision double, "
    "test_recall double, promoted boolean"
)
_DECISION_SCHEMA = (
    "status string, drifted_features int, total_features int, drift_share double, "
    "retrained boolean, best_model string, test_auc double, promoted boolean, served_version int"
)


@dataclass(frozen=True)
class _StageCheckpoints:
    """Checkpoints for the pipeline stages that write to the `out` directory."""

    spark: SparkSession
    out: str
    force: bool = False

    def unless_done(
        self,
        name: str,
        job: Callable[[], JobResult],
        reads: list[str],
        writes: list[str],
        settings,
    ) -> tuple[dict, str | None]:
        """Return a stage's report and failure message, running it unless its checkpoint is valid."""
        path = f"{self.out}/stages/{name}.json"
        digest = fingerprint(self.spark, reads, settings)
        if not self.force and all(
            files.exists(self.spark, output) for output in writes
        ):
            with suppress(MissingInput):
                checkpoint = files.read_json(self.spark, path)
                if checkpoint["digest"] == digest:
                    log.info("%s is up to date", name)
                    return checkpoint["report"], checkpoint["failure"]
        log.info("running %s", name)
        files.write_text(self.spark, path, "")
        result = job()
        checkpoint = {
            "digest": digest,
            "report": result.report,
            "failure": result.failure,
        }
        files.write_json(self.spark, path, checkpoint)
        return result.report, result.failure


def retrain(
    spark: SparkSession,
    export: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> JobResult:
    """Prepare an export, train on it and promote the best model. A failed gate ends the run."""
    checkpoints = _StageCheckpoints(spark, out, force)
    train_path = table_path(out, "train_set")
    test_path = table_path(out, "test_set")
    metadata_path = f"{out}/{METADATA_FILE}"
    model_name = settings.serving.model_name
    prepare_report, _ = checkpoints.unless_done(
        "prepare",
        lambda: prepare_data(spark, export, out, settings),
        reads=[export],
        writes=[train_path, test_path, metadata_path],
        settings=[settings.data, settings.features],
    )
    train_report, failure = checkpoints.unless_done(
        "train",
        lambda: train_and_register(spark, out, registry, out, settings, force),
        reads=[train_path, metadata_path],
        writes=[f"{out}/runs", registry.versions_path, registry.fallback_path],
        settings=[
            *training_settings(settings),
            settings.gate.min_auc,
            registry.path,
            model_name,
        ],
    )
    eval_report = {}
    if not failure:
        version_no = train_report["registered_version"]
        version = registry.find(model_name=model_name, version_no=version_no)
        eval_report, failure = checkpoints.unless_done(
            "evaluate",
            lambda: evaluate_and_promote(
                spark, out, registry, out, settings, version_no
            ),
            reads=[test_path, train_report["location"]],
            writes=[f"{out}/{METRICS_FILE}"],
            settings=[
                settings.gate,
                registry.path,
                version["version_id"],
                version["created_at"],
            ],
        )
    report = eval_report | train_report | prepare_report | {"promoted": not failure}
    return JobResult(create_local_df(spark, [report], _RESULT_SCHEMA), report, failure)


def _refresh_export(
    spark: SparkSession, export: str, lines: str, out: str
) -> JobResult:
    """Write each customer's latest row to `fresh_export` and its features to `fresh_features`."""
    base_df = deliveries.base_customers(read_export(spark, export))
    changes_df = deliveries.customer_changes(read_table(spark, lines))
    customers_df, _ = with_row_index(
        deliveries.merge_customers(base_df.union(changes_df)), ["customer_id"]
    )
    refreshed_df = save(
        customers_df.selectExpr("place + 1 AS row_id", *EXPORT_TYPES),
        out,
        "fresh_export",
    )
    cleaning_stats = collect_single_row(
        cleaning.summarize_cleaning(cleaning.build_split_index(refreshed_df))
    )
    features_df = cleaning.prepare_rows(
        refreshed_df, ["row_id"], cleaning_stats["mean_charge"] or 0.0
    )
    return JobResult(save(features_df, out, "fresh_features"), cleaning_stats)


def retrain_on_drift(
    spark: SparkSession,
    export: str,
    lines: str,
    reference: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Apply deliveries to an export, and retrain on it only if it has drifted from `reference`."""
    fresh_export_path = table_path(out, "fresh_export")
    features_path = table_path(out, "fresh_features")
    _StageCheckpoints(spark, out).unless_done(
        "refresh",
        lambda: _refresh_export(spark, export, lines, out),
        reads=[export, lines],
        writes=[fresh_export_path, features_path],
        settings=None,
    )
    drift_summary = check_drift(spark, reference, features_path, out, settings).report
    report = drift_summary | {
        "retrained": drift_summary["dataset_drift"],
        "promoted": False,
    }
    failure = None
    if drift_summary["dataset_drift"]:
        result = retrain(spark, fresh_export_path, registry, out, settings)
        report = report | result.report
        failure = result.failure
    served_version = registry.served(settings.serving.model_name)
    report["served_version"] = served_version and served_version["version_no"]
    return JobResult(
        create_local_df(spark, [report], _DECISION_SCHEMA), report, failure
    )
