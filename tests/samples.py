"""Helpers for building small test tables from sample data or synthetic customers."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from holdfast.schema import CATEGORICAL, NUMERIC
from holdfast.settings import DEFAULTS, BoostingSettings, ForestSettings, Settings

TABLES = (
    *(
        "subscribers",
        "export_lines",
        "train_set",
        "test_set",
        "live_set",
        "score_requests",
    ),
    *("prediction_log", "run_scores", "model_versions", "model_terms", "model_trees"),
)
# For tests that check job behaviour rather than model quality.
SMALL_MODELS = Settings(
    random_forest=ForestSettings(trees=2, max_depth=5),
    boosted_trees=BoostingSettings(trees=10, max_depth=2),
)
# A synthetic scoring record with only the required keys.
RECORD = {
    "tenure": 17,
    "InternetService": "Fiber optic",
    "Contract": "Month-to-month",
    "PaymentMethod": "Electronic check",
    "MonthlyCharges": 81.25,
    "TotalCharges": 1390.4,
}


def sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_export_line(customer_id: str, tenure: object = 5, churn: str = "No") -> str:
    """Build a CSV export line for a synthetic customer."""
    services = "Yes,No,DSL,No,No,No,No,No,No"
    billing = "One year,Yes,Mailed check,50.5,252.5"
    return f"{customer_id},Male,0,No,No,{tenure},{services},{billing},{churn}"


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def get_latest_version_no(folder: str) -> int:
    """Return the highest version number registered under the default serving model name."""
    versions = read_rows(folder, "model_versions")
    name = DEFAULTS.serving.model_name
    return max(row["version_no"] for row in versions if row["model_name"] == name)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def write_rows(path: Path, name: str, rows: Iterable[dict]) -> str:
    """Write rows to Parquet with the schema of the standard table `name`, and return the path."""
    schema = pq.read_schema(f"{sample_folder('sf0.001')}/{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_folder(folder: Path, source: str, **tables: list[dict]) -> str:
    """Copy the standard tables from `source` to `folder`, overriding those given in `tables`."""
    for name in TABLES:
        rows = tables[name] if name in tables else read_rows(source, name)
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def encode(train: list[dict]) -> np.ndarray:
    """Standardise numeric features and one-hot encode categorical features using NumPy."""
    numeric = np.array([[row[name] for name in NUMERIC] for row in train], float)
    levels = [
        (name, value)
        for name in CATEGORICAL
        for value in sorted({r[name] for r in train})
    ]
    one_hot = np.array(
        [[row[name] == value for name, value in levels] for row in train], float
    )
    return np.hstack([(numeric - numeric.mean(axis=0)) / numeric.std(axis=0), one_hot])


def pairwise_auc(labels: Iterable, scores: Iterable) -> float:
    """Compute the exact AUC by comparing every positive-negative pair."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))
