"""Tests for fitting, persisting and scoring the three model types."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from holdfast.errors import HoldfastError, MissingModel
from holdfast.models import batches, logistic, scoring
from holdfast.models.encoding import Term, category_slots
from holdfast.models.examples import balance_examples, encode_table, sparse_vector
from holdfast.models.model import TREES_SCHEMA, Model, load_model
from holdfast.models.scoring import with_probability
from holdfast.queries import training
from holdfast.schema import NUMERIC
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import load, create_local_df
from tests.samples import encode, read_rows, collect_rows


@pytest.fixture(scope="module")
def train(spark, small):
    return load(spark, small, "train_set")


@pytest.fixture(scope="module")
def examples(train):
    return balance_examples(
        encode_table(train, DEFAULTS), "class_weights", DEFAULTS.data
    )


@pytest.fixture(scope="module")
def grid(spark):
    """XOR dataset: customers churn if they are new or on a monthly contract, but not both."""
    df = spark.range(1200).selectExpr(
        "id AS row_id",
        "int(id % 20) AS tenure",
        "if(id % 3 = 0, 'monthly', 'yearly') AS contract",
    )
    df = df.selectExpr("*", "int((tenure < 6) != (contract = 'monthly')) AS churn")
    return df, balance_examples(encode_table(df, DEFAULTS), "none", DEFAULTS.data)


def test_logistic_loss_is_no_worse_than_spark_ml(spark, small, examples):
    rows = read_rows(small, "train_set")
    features = encode(rows)
    labels = np.array([row["churn"] for row in rows])
    sample_weights = len(rows) / (2 * np.bincount(labels)[labels])

    def objective(*params: float) -> float:
        *coefficients, intercept = params
        losses = np.logaddexp(
            0, (features @ coefficients + intercept) * (1 - 2 * labels)
        )
        return np.dot(coefficients, coefficients) / 2 + 0.1 * sample_weights @ losses

    spark_model = LogisticRegression(
        labelCol="churn",
        weightCol="weight",
        regParam=10 / len(rows),
        standardization=False,
    ).fit(examples.rows.withColumn("features", sparse_vector(examples.encoding)))
    expected = objective(*spark_model.coefficients, spark_model.intercept)
    actual = objective(*training.fit_weighted_logistic(spark, small).toPandas().weight)
    assert expected * (1 - 1e-4) < actual <= expected * (1 + 1e-9)


def test_sum_batches_tree_aggregates_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    df = spark.range(0, 10, numPartitions=14)
    total = batches.sum_batches(
        df, lambda batch: np.bincount(batch["id"], minlength=11)
    )
    assert total.tolist() == [1] * 10 + [0]


def test_evaluates_all_models_across_multiple_scans(train, monkeypatch):
    monkeypatch.setattr(scoring, "MODELS_PER_SCAN", 2)
    models = {
        w: Model("linear", 0.0, (Term("tenure", weight=w / 10),)) for w in (-1, 1, 0)
    }
    aucs = dict(
        scoring.metrics_by_model(train, models, "sign").select("sign", "auc").collect()
    )
    assert aucs[0] == 0.5 and aucs[-1] == pytest.approx(1 - aucs[1]) and aucs[-1] > 0.5


def test_rejects_tree_with_cycle(spark, train):
    split = {"feature": "tenure", "category": "", "threshold": 1.0}
    nodes = [split | {"low": 1, "high": 1}, split | {"low": 0, "high": 0}]
    cyclic_df = create_local_df(
        spark, [{"tree_id": 1, "tree_no": 1, "nodes": nodes}], TREES_SCHEMA
    )
    with pytest.raises(HoldfastError, match="never reaches a leaf"):
        with_probability(train, Model("boosted_trees", 0.0, trees=cyclic_df))


def test_loading_missing_or_partially_saved_model_raises(spark, out):
    with pytest.raises(MissingModel):
        load_model(spark, out)
    Path(out).mkdir()
    Path(out, "model.json").write_text('{"model_type": "logi')
    with pytest.raises(MissingModel):
        load_model(spark, out)


def test_reloaded_model_scores_each_complete_record_once(spark, medium):
    contract_by_id = {
        row["record_id"]: row["contract"]
        for row in read_rows(medium, "live_set")
        if np.isfinite(np.array([row[name] for name in NUMERIC], float)).all()
    }
    scores = training.score_with_reloaded_model(spark, medium).toPandas()
    mean_by_contract = scores.probability.groupby(
        scores.record_id.map(contract_by_id)
    ).mean()
    assert sorted(scores.record_id) == sorted(contract_by_id)
    assert (scores.probability == scores.fitted_probability).all()
    assert mean_by_contract["Month-to-month"] > mean_by_contract["Two year"]


def test_cross_validation_holds_out_every_row_and_flags_best_penalty(spark, small):
    results = collect_rows(training.tune_logistic_penalty(spark, small))
    assert [row["c_value"] for row in results] == [0.001, 0.01, 0.1, 1, 10]
    assert {row["validated_rows"] for row in results} == {
        len(read_rows(small, "train_set"))
    }
    assert all(row["min_auc"] <= row["mean_auc"] <= row["max_auc"] for row in results)
    (best_auc,) = (row["mean_auc"] for row in results if row["is_best"])
    assert best_auc == max(row["mean_auc"] for row in results) >= 0.78


def test_class_weights_and_smote_improve_recall(spark, medium):
    results = {
        row["method"]: row
        for row in collect_rows(training.compare_balancing(spark, medium))
    }
    labels = [row["churn"] for row in read_rows(medium, "train_set")]
    assert (
        results["none"]["fitted_rows"]
        == results["class_weights"]["fitted_rows"]
        == len(labels)
    )
    assert results["smote"]["fitted_rows"] == 2 * labels.count(0)
    for method in ("class_weights", "smote"):
        assert results[method]["test_recall"] > results["none"]["test_recall"]


def test_high_cardinality_feature_is_encoded_fitted_and_scored(spark):
    df = spark.range(10_000).selectExpr(
        "id AS row_id",
        "'plan ' || id % 5000 AS contract",
        "int(id % 5000 % 3 = 0) AS churn",
    )
    encoded = encode_table(df, DEFAULTS)
    slots_df = category_slots(df, encoded.encoding.roles).selectExpr(
        "category", "array(slot_no)"
    )
    codes_df = df.join(encoded.rows, "row_id").select("contract", "codes")
    assert (
        dict(codes_df.collect()) == dict(slots_df.collect())
        and len(encoded.encoding.slots) == 5000
    )
    (model,) = logistic.fit_logistic(
        balance_examples(encoded, "smote", DEFAULTS.data), [10.0], 20
    )
    assert with_probability(df, model).where("abs(probability - churn) > 0.3").isEmpty()


def test_logistic_solvers_converge_to_same_weights_with_smote(train, monkeypatch):
    examples = balance_examples(encode_table(train, DEFAULTS), "smote", DEFAULTS.data)
    (newton_model,) = logistic.fit_logistic(examples, [0.1], 1000)
    monkeypatch.setattr(logistic, "MAX_NEWTON_SLOTS", 0)
    (fallback_model,) = logistic.fit_logistic(examples, [0.1], 1000)
    weights = [
        [term.weight for term in model.terms]
        for model in (newton_model, fallback_model)
    ]
    assert weights[0] == pytest.approx(weights[1], abs=2e-3)


def test_training_requires_both_classes(train):
    with pytest.raises(HoldfastError, match="both"):
        balance_examples(
            encode_table(train.where("churn = 0"), DEFAULTS), "smote", DEFAULTS.data
        )
