"""Test the training jobs with their production settings."""

import math
from functools import partial

import pytest

from holdfast.queries import training
from holdfast.session import run_concurrently
from holdfast.settings import MODEL_TYPES
from tests.samples import get_latest_version_no, pairwise_auc, read_rows, collect_rows


@pytest.fixture(scope="module")
def results(spark, small, medium):
    """Run the jobs concurrently, since the 300 boosting rounds are mostly sequential."""
    folders = {
        training.train_logistic: medium,
        training.train_random_forest: medium,
        training.train_boosted_trees: medium,
        training.train_and_register: small,
        training.retrain_end_to_end: medium,
    }
    jobs = (partial(query, spark, folder) for query, folder in folders.items())
    return dict(zip(folders, run_concurrently(spark, *jobs)))


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic,
        training.train_random_forest,
        training.train_boosted_trees,
    ],
)
def test_full_size_model_passes_quality_gate_on_test_set(results, medium, query):
    scores = results[query].toPandas()
    true_positives = (scores.prediction & (scores.churn == 1)).sum()
    assert sorted(scores.row_id) == sorted(
        row["row_id"] for row in read_rows(medium, "test_set")
    )
    assert scores.probability.between(0, 1).all()
    assert pairwise_auc(scores.churn, scores.probability) >= 0.78
    assert 2 * true_positives / (scores.prediction.sum() + scores.churn.sum()) >= 0.58
    assert true_positives / scores.churn.sum() >= 0.55


def test_best_full_size_model_is_registered_as_next_version(results, small):
    rows = collect_rows(results[training.train_and_register])
    best = max(rows, key=lambda row: row["train_auc"])
    assert tuple(row["model_type"] for row in rows) == MODEL_TYPES
    for row in rows:
        precision = row["train_precision"]
        recall = row["train_recall"]
        assert row["train_samples"] == len(read_rows(small, "train_set"))
        assert row["train_f1"] == pytest.approx(
            2 * precision * recall / (precision + recall)
        )
        assert row["is_best"] == (row is best)
        assert row["registered_version"] == (
            get_latest_version_no(small) + 1 if row is best else None
        )


def test_full_size_retraining_promotes_model(results):
    (row,) = results[training.retrain_end_to_end].collect()
    assert row.test_samples == math.ceil((row.train_samples + row.test_samples) / 5)
    assert (
        row.promoted
        and row.test_auc >= 0.78
        and row.test_f1 >= 0.58
        and row.test_recall >= 0.55
    )
