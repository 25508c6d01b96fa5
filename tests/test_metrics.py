"""Test classifier metrics and the quality gate against hand-computed and brute-force values."""

import numpy as np
import pytest

from holdfast.functions.risk import prediction_columns
from holdfast.operators import gates, metrics
from holdfast.operators.quality import approximate_summary
from holdfast.queries import evaluation
from holdfast.queries.evaluation_sql import RUN_METRICS
from holdfast.settings import GateSettings
from tests.comparing import run_sql
from tests.samples import pairwise_auc, collect_rows

SCORES_SCHEMA = "run string, churn int, probability double"


def test_metrics_match_known_confusion_matrix(spark):
    cell_counts = {(1, 0.9): 229, (1, 0.5): 145, (0, 0.9): 172, (0, 0.1): 861}
    rows = [("a", *cell) for cell, count in cell_counts.items() for _ in range(count)]
    metrics_df = metrics.classifier_metrics(
        spark.createDataFrame(rows, SCORES_SCHEMA), ["run"]
    )
    strict = GateSettings(min_recall=0.62)
    gate_exprs = [
        f"{gates.passes_gate(GateSettings())} AS usual",
        f"{gates.passes_gate(strict)} AS strict",
    ]
    (row,) = metrics_df.selectExpr("*", *gate_exprs).collect()
    assert (row.tp, row.fn, row.fp, row.tn) == (229, 145, 172, 861)
    assert (row.churn_precision, row.churn_recall, row.f1) == (
        229 / 401,
        229 / 374,
        458 / 775,
    )
    assert row.auc == (374 * 861 + 229 * 172 / 2) / (374 * 1033)
    assert (row.usual, row.strict) == (True, False)


def test_exact_and_approximate_auc_match_reference_across_score_distributions(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 6000)
    signal = (labels + rng.normal(size=len(labels))).clip(-4, 4) / 8 + 0.5
    runs = {"spread": signal, "tied": signal.round(1), "narrow": 0.3 + signal / 1e9}
    rows = [
        (run, int(y), float(p))
        for run, scores in runs.items()
        for y, p in zip(labels, scores)
    ]
    scores_df = spark.createDataFrame(
        [*rows, ("left", 1, 0.4), ("stayed", 0, 0.4)], SCORES_SCHEMA
    )
    expected = {run: pairwise_auc(labels, scores) for run, scores in runs.items()}
    expected |= {"left": None, "stayed": None}
    for metric_fn, tolerance in (
        (metrics.classifier_metrics, 1e-12),
        (metrics.approximate_auc, 0.003),
    ):
        actual = dict(metric_fn(scores_df, ["run"]).select("run", "auc").collect())
        assert actual == pytest.approx(expected, abs=tolerance)


def test_sketches_of_uneven_partitions_are_weighted_by_row_count(spark):
    scores_df = spark.range(0, 30_000, numPartitions=300).selectExpr(
        "'a' AS run",
        "int(id % 2 = 0 OR id > 27000) AS churn",
        "id / 30000 AS probability",
    )
    ids = np.arange(30_000)
    labels = (ids % 2 == 0) | (ids > 27_000)
    (estimate,) = metrics.approximate_auc(scores_df, ["run"]).collect()
    assert (estimate.churners, estimate.non_churners) == (labels.sum(), (~labels).sum())
    assert estimate.auc == pytest.approx(pairwise_auc(labels[::7], ids[::7]), abs=0.003)
    (summary,) = approximate_summary(scores_df, ["probability"]).collect()
    assert (summary.p25, summary.p50, summary.p75) == pytest.approx(
        (0.25, 0.5, 0.75), abs=0.003
    )
    assert summary.distinct_count == pytest.approx(summary.value_count, rel=0.03)


def test_approximate_auc_is_close_to_exact_for_every_run(spark, medium):
    def get_auc_by_run(rows: list[dict]) -> dict:
        return {
            (r["round_id"], r["model_type"], r["split_name"]): r["auc"] for r in rows
        }

    exact = get_auc_by_run(run_sql(RUN_METRICS, medium).to_pylist())
    estimated = get_auc_by_run(collect_rows(evaluation.run_auc_approx(spark, medium)))
    assert estimated == pytest.approx(exact, abs=0.003)


def test_prediction_and_risk_level_use_unrounded_probability(spark):
    boundaries = [(p,) for p in (0.349999, 0.35, 0.5, 0.500001, 0.599999, 0.6, None)]
    predictions_df = spark.createDataFrame(boundaries, "probability double").selectExpr(
        *prediction_columns()
    )
    assert predictions_df.collect() == [
        (0.35, False, "LOW"),
        (0.35, False, "MEDIUM"),
        (0.5, False, "MEDIUM"),
        (0.5, True, "MEDIUM"),
        (0.6, True, "MEDIUM"),
        (0.6, True, "HIGH"),
        (None, None, None),
    ]
