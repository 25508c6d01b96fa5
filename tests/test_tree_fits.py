"""Tests for how tree model training shares memory and cores through concurrency and partitioning."""

import time
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from holdfast.models import selection
from holdfast.models.examples import balance_examples, encode_table
from holdfast.plans import retrain, train
from holdfast.schema import EXPORT_TYPES
from holdfast.settings import (
    DEFAULTS,
    MODEL_TYPES,
    BoostingSettings,
    ForestSettings,
    Settings,
)
from holdfast.sources.registry import Registry
from holdfast.sources.tables import save, table_path
from tests.samples import make_export_line

SMALL_TASKS = Settings(
    random_forest=ForestSettings(trees=4, max_depth=3),
    boosted_trees=BoostingSettings(trees=2, max_depth=2, rows_per_task=100),
)


@pytest.fixture(scope="module")
def examples(spark):
    """1,200 synthetic customers, with higher churn at shorter tenures."""
    df = spark.range(1200).selectExpr("id AS row_id", "int(id % 20) AS tenure")
    df = df.selectExpr("*", "int(pmod(hash(row_id), 20) > tenure) AS churn")
    return balance_examples(encode_table(df, DEFAULTS), "none", DEFAULTS.data)


@pytest.fixture
def groves_running(monkeypatch):
    """Record the number of concurrent sub-forest fits at the start of each fit."""
    active_uids = set()
    counts = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        active_uids.add(estimator.uid)
        counts.append(len(active_uids))
        model = original_fit(estimator, df)
        active_uids.remove(estimator.uid)
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    return counts


@pytest.fixture
def boosted_inputs(monkeypatch):
    """Record the input row count and partition count of each boosting fit."""
    input_sizes, original_fit = [], GBTClassifier.fit

    def spy_fit(estimator, df):
        input_sizes.append((df.count(), df.rdd.getNumPartitions()))
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    return input_sizes


def test_retrain_subforest_concurrency_and_gbt_partitioning(
    spark, out, groves_running, boosted_inputs
):
    lines = (
        make_export_line(f"C{n}", 1 + n % 20, "No" if n % 20 > 4 else "Yes")
        for n in range(500)
    )
    rows = [(row_id, *line.split(",")) for row_id, line in enumerate(lines)]
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in EXPORT_TYPES.items()
    )
    export_df = spark.createDataFrame(rows, ["row_id", *EXPORT_TYPES]).selectExpr(
        "row_id", *casts
    )
    save(export_df, out, "export")
    registry = Registry(spark, f"{out}/registry")
    result = retrain.retrain(
        spark, table_path(out, "export"), registry, out, SMALL_TASKS
    )
    assert result.report["promoted"]
    assert (len(groves_running), max(groves_running), boosted_inputs) == (
        4,
        2,
        [(600, 6)],
    )


def test_train_subforest_concurrency_and_gbt_partitioning(
    spark, out, groves_running, boosted_inputs
):
    df = spark.range(500).selectExpr("id AS row_id", "int(id % 20) AS tenure")
    save(df.selectExpr("*", "int(tenure < 5) AS churn"), out, "train_set")
    registry = Registry(spark, f"{out}/registry")
    result = train.train_and_register(spark, out, registry, out, SMALL_TASKS)
    assert result.report["registered_version"] == 1
    assert (len(groves_running), max(groves_running), boosted_inputs) == (
        4,
        2,
        [(750, 8)],
    )


@pytest.mark.parametrize(
    ("settings", "finished_first"), [(SMALL_TASKS, 2), (DEFAULTS, 0)]
)
def test_gbt_waits_for_other_fits_only_at_high_parallelism(
    spark, monkeypatch, settings, finished_first
):
    finished = []

    def slow_fit(model_type, *_):
        finished_at_start = len(finished)
        time.sleep(2)
        finished.append(model_type)
        return model_type, finished_at_start

    monkeypatch.setattr(selection, "fit_model", slow_fit)
    df = spark.range(500).selectExpr(
        "id AS row_id", "int(id) AS tenure", "int(id % 2) AS churn"
    )
    models = selection.fit_models(df, MODEL_TYPES, "none", settings)
    assert tuple(models) == MODEL_TYPES
    assert list(models.values()) == list(zip(MODEL_TYPES, [0, 0, finished_first]))
