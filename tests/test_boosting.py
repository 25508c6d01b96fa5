"""Test gradient boosting over byte-packed blocks, used for large training sets."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from holdfast.models import boosting, branches
from holdfast.models.model import load_model
from holdfast.models.scoring import metrics_by_model
from holdfast.plans import retrain, train
from holdfast.schema import EXPORT_TYPES
from holdfast.settings import BoostingSettings, ForestSettings, Settings
from holdfast.sources.registry import Registry
from holdfast.sources.tables import save, table_path
from tests.samples import make_export_line
from tests.test_branches import customers

PACKED = Settings(
    random_forest=ForestSettings(trees=4, max_depth=3, branch_rows=400),
    boosted_trees=BoostingSettings(trees=7, max_depth=2, unpacked_rows=400),
)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(branches, "CELLS_PER_BLOCK", 4000)


def test_subsample_differs_per_round_and_is_stable_across_tree_levels():
    bins = np.random.default_rng(0).integers(
        branches.BINS, size=(3, 20_000), dtype=np.uint8
    )
    block = boosting._Block(0, bins, np.where(bins[0] > 9, 1, -1), bins[1] / 10)
    round_2, round_3 = (
        block.sums(boosting._Tree(tree_no), [1], 0.9, 42)[0] for tree_no in (2, 3)
    )
    children = block.sums(boosting._Tree(2, splits={1: (2, 7)}), [2, 3], 0.9, 42)
    assert round_2[0, :, 1].sum() == pytest.approx(18_000, rel=0.01)
    assert np.array_equal(children.sum(axis=0), round_2) and not np.array_equal(
        round_2, round_3
    )


def test_retraining_on_large_input_uses_block_boosting(spark, out, monkeypatch):
    monkeypatch.setattr(GBTClassifier, "fit", None)
    # A synthetic export in which short-tenure customers churn.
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
    outcome = retrain.retrain(spark, table_path(out, "export"), registry, out, PACKED)
    assert outcome.report["promoted"]


def test_training_on_large_input_saves_all_trees_and_scores_all_rows(
    spark, out, monkeypatch
):
    monkeypatch.setattr(GBTClassifier, "fit", None)
    save(customers(spark, 0), out, "train_set")
    outcome = train.train_and_register(
        spark, out, Registry(spark, f"{out}/registry"), out, PACKED
    )
    assert outcome.report["registered_version"] == 1
    *_, boosted = train.train_models(spark, out, out, settings=PACKED)
    assert (
        boosted.metrics["train_samples"] == 3000 and boosted.metrics["train_auc"] > 0.85
    )
    tree_numbers = load_model(spark, boosted.location).fetch_trees()["tree_no"]
    assert tree_numbers.to_pylist() == list(range(1, 8))
