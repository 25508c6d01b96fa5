"""Churn classification metrics, computed for any number of models, splits or segments at once.

A scores DataFrame has `churn` and `probability` columns; `keys` are its grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import stack
from holdfast.functions.risk import predicts_churn
from holdfast.functions.sketches import SKETCH_PART, SKETCH_POINTS, sketch_points
from holdfast.functions.values import safe_ratio
from holdfast.operators.counts import aggregate_by_category
from holdfast.operators.grouping import aggregate
from holdfast.operators.ordering import over, running_totals
from holdfast.sources.scratch import materialize

CLASS_COUNTS = ("count_if(churn = 1) AS churners", "count_if(churn = 0) AS stayers")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a probability between 0 and 1."""
    return scores.filter("churn IN (0, 1) AND probability BETWEEN 0 AND 1")


def _class_metrics(tp: str, fp: str, fn: str) -> tuple[str, str, str]:
    """Return SQL expressions for the precision, recall and F1 of one class."""
    return (
        safe_ratio(tp, f"{tp} + {fp}"),
        safe_ratio(tp, f"{tp} + {fn}"),
        safe_ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    )


_PRECISION, _RECALL, _F1 = _class_metrics("tp", "fp", "fn")


def classifier_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group size, churn rate, AUC, F1, precision, recall and confusion counts."""
    return metrics_from_counts(
        aggregate(scores, [*keys, "probability"], *CLASS_COUNTS), keys
    )


def category_metrics(scores: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute `classifier_metrics` per `feature` and `category` for the given feature columns."""
    counts = aggregate_by_category(
        scores, feature_names, ["probability"], *CLASS_COUNTS
    )
    return metrics_from_counts(counts, ["feature", "category"])


def metrics_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics per group from `churners` and `stayers` counts by probability.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting half. Pairs are counted from running totals in integer arithmetic, so equal AUCs
    compare exactly equal. Rows without a valid probability are excluded.
    """
    valid_counts = materialize(counts).filter("probability BETWEEN 0 AND 1")
    predicted_churn = predicts_churn()
    totals = aggregate(
        running_totals(valid_counts, keys, "probability", ["stayers"]),
        keys,
        "sum(CAST(churners AS decimal(17)) * (2 * stayers_through - stayers)) AS half_wins",
        f"sum(if({predicted_churn}, churners, 0)) AS tp",
        f"sum(if({predicted_churn}, stayers, 0)) AS fp",
        f"sum(if({predicted_churn}, 0, churners)) AS fn",
        f"sum(if({predicted_churn}, 0, stayers)) AS tn",
    )
    return totals.selectExpr(
        *keys,
        "tp + fp + fn + tn AS samples",
        "(tp + fn) / (tp + fp + fn + tn) AS churn_rate",
        "try_divide(double(half_wins), 2D * (tp + fn) * (fp + tn)) AS auc",
        f"{_F1} AS f1",
        f"{_PRECISION} AS churn_precision",
        f"{_RECALL} AS churn_recall",
        *("tp", "fp", "fn", "tn"),
    )


def split_metric_columns(split: str) -> list[str]:
    """Return select expressions that prefix the four main metrics with the split name."""
    names = ("auc", "f1", "churn_precision", "churn_recall")
    return [f"{name} AS {split}_{name.removeprefix('churn_')}" for name in names]


def approximate_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and AUC within 0.003 per group, in one scan without ranking rows.

    Each class is reduced to a quantile sketch. The sketch bounds rank error rather than value
    error, so the bound also holds for tied or tightly clustered scores.
    """
    sketches = aggregate(
        scores.selectExpr("*", SKETCH_PART),
        [*keys, "churn", "part"],
        *CLASS_COUNTS,
        f"{sketch_points('probability')} AS points",
    )
    points = sketches.selectExpr(
        *keys, "churners", "stayers", "explode(points) AS point"
    )
    rank_diff = (
        f"sum(stayers) {over(keys, 'point')} - sum(stayers) {over(keys, 'point DESC')}"
    )
    return aggregate(
        points.selectExpr("*", f"double({rank_diff}) AS wins_less_losses"),
        keys,
        f"sum(churners) DIV {SKETCH_POINTS} AS churners",
        f"sum(stayers) DIV {SKETCH_POINTS} AS non_churners",
        "0.5 + try_divide(sum(churners * wins_less_losses), 2D * sum(churners) * sum(stayers)) "
        "AS auc",
    )


def confusion_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix counts (tp, fp, fn, tn) per group."""
    predicted_churn = predicts_churn()
    return aggregate(
        scores,
        keys,
        f"count_if(churn = 1 AND {predicted_churn}) AS tp",
        f"count_if(churn = 0 AND {predicted_churn}) AS fp",
        f"count_if(churn = 1 AND NOT {predicted_churn}) AS fn",
        f"count_if(churn = 0 AND NOT {predicted_churn}) AS tn",
    )


def unpivot_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four rows per group, each with its share of the actual class."""
    cells = [
        (str(actual), str(predicted), cell, f"try_divide({cell}, {' + '.join(row)})")
        for actual, row in enumerate([("tn", "fp"), ("fn", "tp")])
        for predicted, cell in enumerate(row)
    ]
    return counts.selectExpr(
        *keys, stack(cells, "actual, predicted, row_count, share_of_actual")
    )


def class_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a classification report per group: both classes, accuracy, macro and weighted means."""
    negative = _class_metrics("tn", "fn", "fp")
    positive = _class_metrics("tp", "fp", "fn")
    total = "(tp + fp + fn + tn)"
    macro_avg = (f"({neg} + {pos}) / 2" for neg, pos in zip(negative, positive))
    weighted_avg = (
        f"({neg} * (tn + fp) + {pos} * (tp + fn)) / {total}"
        for neg, pos in zip(negative, positive)
    )
    report_rows = [
        ("'No Churn'", *negative, "tn + fp"),
        ("'Churn'", *positive, "tp + fn"),
        ("'accuracy'", "double(NULL)", "double(NULL)", f"(tp + tn) / {total}", total),
        ("'macro avg'", *macro_avg, total),
        ("'weighted avg'", *weighted_avg, total),
    ]
    output_cols = "report_line, class_precision, class_recall, f1, support"
    return counts.selectExpr(*keys, stack(report_rows, output_cols))


def cutoff_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics per group and cutoff (0 to 100 percent), predicting churn above it."""
    rounded_pct = "int(rint(probability * 100))"
    # Compare against the cutoff itself so floating-point error (0.07 * 100) cannot change the step.
    step_expr = f"{rounded_pct} - int(probability <= {rounded_pct} / 100D) AS step"
    step_counts = aggregate(scores, [*keys, step_expr], *CLASS_COUNTS)
    cutoff_counts = aggregate(
        step_counts.selectExpr("*", "explode(sequence(0, 100)) AS cutoff_percent"),
        [*keys, "cutoff_percent"],
        "sum(if(step >= cutoff_percent, churners, 0)) AS tp",
        "sum(if(step >= cutoff_percent, stayers, 0)) AS fp",
        "sum(if(step < cutoff_percent, churners, 0)) AS fn",
        "sum(stayers) AS stayers",
    )
    return cutoff_counts.selectExpr(
        *keys,
        *("cutoff_percent", "tp", "fp"),
        f"{_PRECISION} AS churn_precision",
        f"{_RECALL} AS churn_recall",
        f"{safe_ratio('fp', 'stayers')} AS false_positive_rate",
        f"{_F1} AS f1",
    )
