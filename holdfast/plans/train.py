"""Training jobs: fit, evaluate, save and log models, and register the best one."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInput
from holdfast.models import selection
from holdfast.models.encoding import Term, terms_table
from holdfast.models.examples import balance_examples, encode_table
from holdfast.models.model import load_model, save_model
from holdfast.operators.metrics import split_metric_columns
from holdfast.plans.outcome import JobResult
from holdfast.plans.prepare import resolve_feature_roles
from holdfast.schema import LABEL
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, MODEL_TYPES, Settings
from holdfast.sources import files
from holdfast.sources.registry import Registry
from holdfast.sources.run_log import Run, log_runs
from holdfast.sources.tables import (
    fingerprint,
    create_local_df,
    read_table,
    spread,
    table_path,
)

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
FOLDS = 5

_RESULT_SCHEMA = (
    "model_type string, train_samples bigint, train_auc double, train_f1 double, "
    "train_precision double, train_recall double, is_best boolean, registered_version int"
)
_TUNING_SCHEMA = (
    "c_value double, validated_rows bigint, mean_auc double, min_auc double, max_auc double, "
    "is_best boolean"
)


def training_settings(
    settings: Settings, model_types: Sequence[str] = MODEL_TYPES
) -> list:
    """Return the settings sections that affect model training."""
    return [
        settings.data,
        settings.features,
        *(getattr(settings, name) for name in model_types),
    ]


def _read_train(
    spark: SparkSession, data: str, settings: Settings
) -> tuple[DataFrame, Settings]:
    path = table_path(data, "train_set")
    train_df = read_table(spark, path, ["row_id", LABEL])
    return train_df, replace(
        settings, features=resolve_feature_roles(spark, data, settings.features)
    )


def _build_run_params(
    model_type: str, settings: Settings, **overrides
) -> dict[str, str]:
    params = asdict(settings.data) | asdict(getattr(settings, model_type)) | overrides
    return {name: str(value) for name, value in params.items()}


def train_models(
    spark: SparkSession,
    data: str,
    out: str,
    model_types: Sequence[str] = MODEL_TYPES,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> list[Run]:
    """Fit models on the oversampled train table in `data`, then save and log them under `out`.

    Metrics exclude synthetic rows. Completed runs with the same table and settings are reused
    unless `force` is set.
    """
    train_df, settings = _read_train(spark, data, settings)
    train_path = table_path(data, "train_set")
    run_id = fingerprint(spark, [train_path], training_settings(settings, model_types))
    run_dir = files.qualify_path(spark, f"{out}/runs/{run_id}")
    if not force:
        with suppress(MissingInput):
            return [
                Run(**run) for run in files.read_json(spark, f"{run_dir}/runs.json")
            ]
    models = selection.fit_models(train_df, model_types, "smote", settings)
    metrics_df = selection.evaluate_models(
        spread(train_df, train_path), models, "model_type"
    )
    metrics_expr = (
        f"struct(samples AS train_samples, {', '.join(split_metric_columns('train'))})"
    )
    save_tasks = (
        partial(save_model, spark, models[name], f"{run_dir}/{name}") for name in models
    )
    rows, *_ = run_concurrently(
        spark, metrics_df.selectExpr("model_type", metrics_expr).collect, *save_tasks
    )
    metrics_by_type = dict(rows)
    runs = [
        Run(
            run_id,
            model_type,
            _build_run_params(model_type, settings, balancing="smote"),
            metrics_by_type[model_type].asDict(),
            f"{run_dir}/{model_type}",
        )
        for model_type in model_types
    ]
    log_runs(spark, out, runs)
    files.write_json(spark, f"{run_dir}/runs.json", [asdict(run) for run in runs])
    return runs


def _register(registry: Registry, run: Run, model_name: str) -> int:
    """Stage a run's model if unregistered, save it as the fallback and return its version."""
    spark = registry.spark
    model = load_model(spark, run.location)
    if not registry.find(model_name=model_name, location=run.location):
        entry = {
            **asdict(run),
            "intercept": model.intercept,
            "description": f"run {run.run_id}",
        }
        schema = (
            "model_type string, intercept double, description string, location string"
        )
        registry.stage(create_local_df(spark, [entry], schema), model_name)
    save_model(spark, model, registry.fallback_path)
    return registry.find(model_name=model_name, location=run.location)["version_no"]


def train_and_register(
    spark: SparkSession,
    data: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> JobResult:
    """Train all three classifiers and stage the best by train AUC if it meets the minimum AUC."""
    runs = train_models(spark, data, out, MODEL_TYPES, settings, force)
    best_run = max(runs, key=lambda run: run.metrics["train_auc"])
    auc = best_run.metrics["train_auc"]
    min_auc = settings.gate.min_auc
    version_no = (
        _register(registry, best_run, settings.serving.model_name)
        if auc >= min_auc
        else None
    )
    rows = (
        {
            "model_type": run.model_type,
            **run.metrics,
            "is_best": run is best_run,
            "registered_version": version_no if run is best_run else None,
        }
        for run in runs
    )
    report = {
        "best_model": best_run.model_type,
        "train_auc": auc,
        "registered_version": version_no,
        "location": best_run.location,
    }
    failure = (
        None if version_no else f"the best train AUC, {auc:.4f}, is below {min_auc}"
    )
    return JobResult(create_local_df(spark, rows, _RESULT_SCHEMA), report, failure)


def fit_weights(
    spark: SparkSession, data: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Save a class-weighted logistic regression as `weighted_logistic`; return its coefficients."""
    encoded_table = encode_table(*_read_train(spark, data, settings))
    terms = []
    if len(encoded_table.class_sizes) == 2:
        examples = balance_examples(encoded_table, "class_weights", settings.data)
        model = selection.fit_model("logistic_regression", examples, settings)
        save_model(spark, model, f"{out}/weighted_logistic")
        terms = [*model.terms, Term("intercept", weight=model.intercept)]
    weights_df = terms_table(spark, terms).select("feature", "category", "weight")
    return JobResult(
        weights_df,
        failure=None if terms else "the train table lacks one of the classes",
    )


def tune_penalty(
    spark: SparkSession, data: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Tune the logistic regression's C by cross-validation and log each candidate as a run."""
    train_df, settings = _read_train(spark, data, settings)
    model_type = "logistic_regression"
    cv_results_df = selection.cross_validate_penalties(
        train_df, PENALTIES, FOLDS, settings
    )
    cv_rows = [row.asDict() for row in sorted(cv_results_df.collect())]
    best_row = max(cv_rows, key=lambda row: row["mean_auc"] or 0)
    train_path = table_path(data, "train_set")
    search_id = fingerprint(
        spark, [train_path], training_settings(settings, [model_type])
    )
    runs = (
        Run(
            f"{search_id}-c{row['c_value']}",
            model_type,
            _build_run_params(
                model_type,
                settings,
                c=row["c_value"],
                balancing="class_weights",
                folds=FOLDS,
            ),
            {key: value for key, value in row.items() if key != "c_value"},
        )
        for row in cv_rows
    )
    log_runs(spark, out, runs)
    result_rows = (row | {"is_best": row is best_row} for row in cv_rows)
    return JobResult(create_local_df(spark, result_rows, _TUNING_SCHEMA), best_row)
