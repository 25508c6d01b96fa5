"""Test branch-wise random forest training, used when the data is too large for one task."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from holdfast.models import branches
from holdfast.models.examples import balance_examples, encode_table
from holdfast.models.scoring import metrics_by_model
from holdfast.plans import retrain
from holdfast.schema import EXPORT_TYPES
from holdfast.settings import DEFAULTS, BoostingSettings, ForestSettings, Settings
from holdfast.sources.registry import Registry
from holdfast.sources.tables import save, table_path
from tests.samples import make_export_line


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(branches, "CELLS_PER_BLOCK", 4000)


def customers(spark, start_id):
    """Generate 3,000 customers with higher churn for short tenures and monthly contracts."""
    df = spark.range(start_id, start_id + 3000).selectExpr(
        "id AS row_id",
        "int(id % 20) AS tenure",
        "20 + pmod(hash(id, 1), 9000) / 100 AS monthly_charges",
        "if(id % 3 = 0, 'monthly', 'yearly') AS contract",
    )
    risk = (
        "pmod(hash(row_id), 12) + 8 * int(contract = 'monthly') + monthly_charges / 20"
    )
    return df.selectExpr("*", f"int({risk} > tenure + 6) AS churn")


@pytest.fixture(scope="module")
def examples(spark):
    return balance_examples(
        encode_table(customers(spark, 0), DEFAULTS), "smote", DEFAULTS.data
    )


def impurity(samples):
    churn_weight = samples[:, -2] @ samples[:, -1]
    total_weight = samples[:, -1].sum()
    return churn_weight * (total_weight - churn_weight) / max(total_weight, 1)


def test_retraining_on_large_input_uses_branch_wise_training(spark, out, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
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
    settings = Settings(
        random_forest=ForestSettings(trees=4, max_depth=3, branch_rows=400),
        boosted_trees=BoostingSettings(trees=2, max_depth=2),
    )
    registry = Registry(spark, f"{out}/registry")
    outcome = retrain.retrain(spark, table_path(out, "export"), registry, out, settings)
    assert outcome.report["promoted"]
