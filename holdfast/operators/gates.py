"""Quality gates for data and models. A metric that cannot be computed fails its check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import literal, stack
from holdfast.functions.values import is_missing
from holdfast.operators.grouping import aggregate, union_datasets
from holdfast.schema import FEATURE_TYPES, LABEL, SERVICES
from holdfast.settings import GateSettings

# Data quality thresholds for prepared datasets.
MIN_TRAIN_ROWS = 100
TEST_SHARE_TOLERANCE = 0.02
CHURN_RATE_RANGE = (0.10, 0.50)
# Allowed difference between a model's AUC and the AUC recorded by its training run.
AUC_TOLERANCE = 0.01


def metric_thresholds(settings: GateSettings) -> dict[str, float]:
    """Return the minimum required value for each gated metric."""
    return {
        "auc": settings.min_auc,
        "f1": settings.min_f1,
        "churn_recall": settings.min_recall,
    }


def passes_gate(settings: GateSettings) -> str:
    """Build a predicate that checks whether a row of metrics meets every threshold."""
    all_passed = " AND ".join(
        f"{name} >= {literal(threshold)}"
        for name, threshold in metric_thresholds(settings).items()
    )
    return f"coalesce({all_passed}, false)"


def _evaluate_checks(
    metrics: DataFrame, checks: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per (expression, rule) check; the expression replaces `{}` in the rule."""
    report_rows = [
        (
            literal(name),
            f"double({observed})",
            f"coalesce({rule.format(observed)}, false)",
        )
        for name, (observed, rule) in checks.items()
    ]
    return metrics.selectExpr(stack(report_rows, "check_name, observed, passed"))


def data_checks(train: DataFrame, test: DataFrame, test_share: float) -> DataFrame:
    """Run data quality checks on the train and test datasets in a single scan."""
    column_types = {
        name: dtype for name, dtype in FEATURE_TYPES.items() if name in train.columns
    }
    column_types[LABEL] = "int"
    missing_count = " + ".join(
        f"int({is_missing(name, dtype)})" for name, dtype in column_types.items()
    )
    combined = union_datasets(
        {"train": train, "test": test},
        [f"{missing_count} AS gaps", LABEL, "is_long_term", "num_services"],
    )
    train_filter = "FILTER (WHERE dataset = 'train')"
    test_filter = "FILTER (WHERE dataset = 'test')"
    min_rate, max_rate = map(literal, CHURN_RATE_RANGE)
    test_share_rule = (
        f"abs({{}} - {literal(test_share)}) < {literal(TEST_SHARE_TOLERANCE)}"
    )
    checks = {
        "train_missing_cells": (f"coalesce(sum(gaps) {train_filter}, 0)", "{} = 0"),
        "test_missing_cells": (f"coalesce(sum(gaps) {test_filter}, 0)", "{} = 0"),
        "test_share": ("avg(int(dataset = 'test'))", test_share_rule),
        "train_rows": (f"count(*) {train_filter}", f"{{}} > {MIN_TRAIN_ROWS}"),
        "bad_labels": (
            f"count_if(({LABEL} IN (0, 1)) IS NOT TRUE) {train_filter}",
            "{} = 0",
        ),
        "bad_long_term": (
            f"count_if((is_long_term IN (0, 1)) IS NOT TRUE) {train_filter}",
            "{} = 0",
        ),
        "churn_rate": (
            f"avg(int({LABEL} <=> 1)) {train_filter}",
            f"{{}} BETWEEN {min_rate} AND {max_rate}",
        ),
        "min_services": (f"min(num_services) {train_filter}", "{} >= 0"),
        "max_services": (
            f"max(num_services) {train_filter}",
            f"{{}} <= {len(SERVICES)}",
        ),
    }
    metrics = combined.selectExpr(
        *(f"{expr} AS {name}" for name, (expr, _) in checks.items())
    )
    return _evaluate_checks(
        metrics, {name: (name, rule) for name, (_, rule) in checks.items()}
    )


def model_checks(metrics: DataFrame, settings: GateSettings) -> DataFrame:
    """Run acceptance checks on a metrics row that includes the score range and `saved_auc`."""
    checks = {
        name.removeprefix("churn_"): (name, f"{{}} >= {literal(threshold)}")
        for name, threshold in metric_thresholds(settings).items()
    }
    checks |= {
        "precision": ("churn_precision", "{} > 0"),
        "min_probability": ("min_probability", "{} >= 0"),
        "max_probability": ("max_probability", "{} <= 1"),
        "saved_auc": ("saved_auc", f"abs({{}} - auc) < {literal(AUC_TOLERANCE)}"),
    }
    return _evaluate_checks(metrics, checks)


def run_checks(
    metrics: DataFrame, run_keys: Sequence[str], settings: GateSettings
) -> DataFrame:
    """Evaluate each run's training gate and three test gates from its metrics by `split_name`."""
    gated_metrics = [
        ("train", "auc"),
        *(("test", name) for name in metric_thresholds(settings)),
    ]
    checks = {
        f"{split}_{name.removeprefix('churn_')}": (split, name)
        for split, name in gated_metrics
    }
    observed = aggregate(
        metrics,
        run_keys,
        *(
            f"max({name}) FILTER (WHERE split_name = '{split}') AS {check}"
            for check, (split, name) in checks.items()
        ),
    )
    thresholds = {
        check: literal(metric_thresholds(settings)[name])
        for check, (_, name) in checks.items()
    }
    pass_conditions = {
        check: f"coalesce({check} >= {threshold}, false)"
        for check, threshold in thresholds.items()
    }
    all_passed = " AND ".join(pass_conditions.values())
    report_rows = [
        (literal(name), name, thresholds[name], pass_conditions[name], all_passed)
        for name in checks
    ]
    output_cols = "check_name, observed, threshold, passed, run_passed"
    return observed.selectExpr(*run_keys, stack(report_rows, output_cols))
