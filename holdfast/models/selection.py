"""Model selection: fit several models on one training set and compare their metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.literals import lookup
from holdfast.models.examples import (
    BALANCING_METHODS,
    Examples,
    balance_examples,
    encode_table,
)
from holdfast.models.logistic import fit_logistic
from holdfast.models.model import Model
from holdfast.models.scoring import metrics_by_model, scores_by_model
from holdfast.models.trees import fit_boosted_trees, fit_forest
from holdfast.operators.cohorts import class_sizes
from holdfast.operators.grouping import aggregate, union_all
from holdfast.operators.metrics import classifier_metrics, split_metric_columns
from holdfast.operators.sampling import stratified_folds
from holdfast.session import run_concurrently
from holdfast.settings import Settings


def fit_model(model_type: str, examples: Examples, settings: Settings) -> Model:
    """Fit one of `MODEL_TYPES` with its section of the settings."""
    if model_type == "random_forest":
        return fit_forest(examples, settings.random_forest, settings.data.seed)
    if model_type == "boosted_trees":
        return fit_boosted_trees(examples, settings.boosted_trees, settings.data.seed)
    logistic_settings = settings.logistic_regression
    return fit_logistic(
        examples, [logistic_settings.c], logistic_settings.max_iterations
    )[0]


def fit_models(
    train: DataFrame, model_types: Sequence[str], balancing: str, settings: Settings
) -> dict[str, Model]:
    """Encode and balance the training set once, then fit the models concurrently.

    If boosting needs more than its minimum task count, it runs last and alone. Otherwise its many
    short jobs would each queue behind the other fits and stay on the executors free at the start.
    """
    examples = balance_examples(encode_table(train, settings), balancing, settings.data)
    fit_jobs = {
        name: partial(fit_model, name, examples, settings) for name in model_types
    }
    boosting = settings.boosted_trees
    rows = min(examples.size, boosting.max_rows)
    defer_boosting = (
        rows > boosting.unpacked_rows or boosting.tasks(rows) > boosting.partitions
    )
    concurrent_types = [
        name for name in fit_jobs if not (defer_boosting and name == "boosted_trees")
    ]
    models = dict(
        zip(
            concurrent_types,
            run_concurrently(train.sparkSession, *map(fit_jobs.get, concurrent_types)),
        )
    )
    return {name: models.get(name) or fit() for name, fit in fit_jobs.items()}


def _impute_missing_values(rows: DataFrame, models: dict) -> DataFrame:
    """Impute missing numeric values as in training. The models must share an encoding."""
    return next(iter(models.values())).fill_numbers(rows)


def evaluate_models(rows: DataFrame, models: dict, key: str) -> DataFrame:
    """Compute each model's metrics on labelled rows. The models must share an encoding."""
    return metrics_by_model(_impute_missing_values(rows, models), models, key)


def cross_validate_penalties(
    train: DataFrame, c_values: Sequence[float], folds: int, settings: Settings
) -> DataFrame:
    """Compute validation AUCs per C for class-weighted logistic regression over stratified folds.

    The encoding is refitted for each fold to avoid leakage from the validation rows.
    """
    fold_expr = stratified_folds(train, class_sizes(train), folds, settings.data.seed)

    def score_fold(fold: int) -> DataFrame:
        encoded = encode_table(train.filter(f"{fold_expr} != {fold}"), settings)
        examples = balance_examples(encoded, "class_weights", settings.data)
        fitted_models = fit_logistic(
            examples, c_values, settings.logistic_regression.max_iterations
        )
        models = dict(zip(c_values, fitted_models))
        validation_df = _impute_missing_values(
            train.filter(f"{fold_expr} = {fold}"), models
        )
        return scores_by_model(validation_df, models, "c_value").selectExpr(
            "*", f"{fold} AS fold"
        )

    jobs = (partial(score_fold, fold) for fold in range(folds))
    scores_df = union_all(run_concurrently(train.sparkSession, *jobs))
    return aggregate(
        classifier_metrics(scores_df, ["c_value", "fold"]),
        ["c_value"],
        "sum(samples) AS validated_rows",
        "avg(auc) AS mean_auc",
        "min(auc) AS min_auc",
        "max(auc) AS max_auc",
    )


def compare_balancing_methods(
    train: DataFrame, test: DataFrame, settings: Settings
) -> DataFrame:
    """Compute logistic regression test metrics for each class balancing method."""
    encoded = encode_table(train, settings)

    def fit_with_balancing(method: str) -> tuple[Model, int]:
        examples = balance_examples(encoded, method, settings.data)
        return fit_model("logistic_regression", examples, settings), examples.size

    jobs = (partial(fit_with_balancing, method) for method in BALANCING_METHODS)
    models, row_counts = zip(*run_concurrently(train.sparkSession, *jobs))
    fitted_rows = lookup("method", dict(zip(BALANCING_METHODS, row_counts)))
    return evaluate_models(
        test, dict(zip(BALANCING_METHODS, models)), "method"
    ).selectExpr(
        "method", f"bigint({fitted_rows}) AS fitted_rows", *split_metric_columns("test")
    )
