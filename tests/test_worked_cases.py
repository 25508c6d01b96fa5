"""Check results against hand-computed values and verify the auxiliary tables that jobs write."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from holdfast.models.model import load_model
from holdfast.plans import encode, train
from holdfast.queries import drift, evaluation, quality
from holdfast.schema import NUMERIC
from holdfast.sources.run_log import read_runs
from holdfast.streaming.exports import prepare_deliveries
from holdfast.streaming.tables import StreamTable, day_partition
from tests.samples import (
    make_export_line,
    read_rows,
    collect_rows,
    write_folder,
    write_rows,
)


@pytest.fixture(scope="module")
def worked(small, tmp_path_factory):
    """A dataset with four training rows, four production records in one week, and four test scores."""
    train_row = read_rows(small, "train_set")[0]
    live_row = read_rows(small, "live_set")[0]
    columns = ("tenure", "partner", "dependents")
    train_values = [
        (0, "Yes", "Yes"),
        (0, "Yes", "Yes"),
        (4, "No", "Yes"),
        (4, "No", "No"),
    ]
    live_values = [
        (1, "Yes", "No"),
        (3, "Yes", "No"),
        (5, "Yes", "No"),
        (7, "No", "No"),
    ]
    run = {
        "round_id": 1,
        "model_type": "random_forest",
        "split_name": "test",
        "row_id": 1,
    }
    scores = [(1, 0.9), (0, 0.6), (1, 0.5), (0, 0.1)]
    return write_folder(
        tmp_path_factory.mktemp("worked"),
        small,
        train_set=[
            train_row | dict(zip(columns, row), row_id=i)
            for i, row in enumerate(train_values)
        ],
        live_set=[
            live_row
            | dict(zip(columns, row), record_id=i, seen_at=datetime(2026, 1, 7))
            for i, row in enumerate(live_values)
        ],
        run_scores=[
            run | {"churn": churn, "probability": score} for churn, score in scores
        ],
    )


def test_weekly_drift(spark, worked):
    rows = {row.feature: row for row in drift.drift_by_week(spark, worked).collect()}
    assert rows["tenure"].week_start == date(2026, 1, 5)
    assert rows["tenure"].score == pytest.approx((1 + 3 + 1 + 3) / 4 / 2)
    terms = [(1 / 2, 5 / 8), (1 / 2, 3 / 8), (3 / 4, 5 / 8), (1 / 4, 3 / 8)]
    divergence = sum(prob * math.log(prob / mean) for prob, mean in terms) / 2
    assert rows["partner"].score == pytest.approx(math.sqrt(divergence))


def test_population_stability_index(spark, worked):
    row = drift.drift_psi(spark, worked).filter("feature = 'partner'").first()
    assert (row.bin_count, row.psi, row.drifted) == (
        2,
        pytest.approx(math.log(3) / 4),
        True,
    )


def test_cramers_v(spark, worked):
    pair_filter = "feature_a = 'dependents' AND feature_b = 'partner'"
    actual_df = quality.categorical_associations(spark, worked).filter(pair_filter)
    expected = {
        "train_set": pytest.approx(2 / math.sqrt(2 * 2 * 3 * 1)),
        "live_set": None,
    }
    assert dict(actual_df.select("dataset", "cramers_v").collect()) == expected


def test_threshold_curve(spark, worked):
    curve = {
        row[2]: row[3:] for row in evaluation.threshold_curve(spark, worked).collect()
    }
    assert curve[49] == pytest.approx((2, 1, 2 / 3, 1, 1 / 2, 4 / 5))
    assert curve[50] == pytest.approx((1, 1, 1 / 2, 1 / 2, 1 / 2, 1 / 2))
    assert curve[90] == (0, 0, 0, 0, 0, 0)


def test_scaling_stats_encoding_and_class_weights_are_stored(spark, small, out):
    encode.standardize(spark, small, out)
    vectors_df = encode.encode_records(
        spark, small, f"{small}/live_set.parquet", out
    ).table
    encode.weigh_classes(spark, small, out)
    scales = read_rows(out, "scales")
    slots = read_rows(out, "encoding")
    values = np.array(
        [[row[name] for name in NUMERIC] for row in read_rows(small, "train_set")]
    )
    assert [row["center"] for row in scales] == pytest.approx(values.mean(axis=0))
    assert [row["spread"] for row in scales] == pytest.approx(values.std(axis=0))
    assert slots[: len(NUMERIC)] == scales and len(slots) == len(
        vectors_df.first().features
    )
    weighted_rows = read_rows(out, "weighted_train_set")
    total_churn_weight = sum(
        row["class_weight"] for row in weighted_rows if row["churn"]
    )
    assert len(weighted_rows) == len(values) == pytest.approx(2 * total_churn_weight)


def test_weighted_model_and_tuning_runs_are_stored(spark, small, out):
    weights = [
        row["weight"]
        for row in collect_rows(train.fit_weights(spark, small, out).table)
    ]
    model = load_model(spark, f"{out}/weighted_logistic")
    assert [*(term.weight for term in model.terms), model.intercept] == weights
    tuning_rows = train.tune_penalty(spark, small, out).table.collect()
    auc_by_c = {row.c_value: row.mean_auc for row in tuning_rows}
    logged_runs = read_runs(spark, out).collect()
    assert {
        float(run.settings["c"]): run.metrics["mean_auc"] for run in logged_runs
    } == auc_by_c


def test_incomplete_streamed_lines_are_stored_with_missing_column_names(
    spark, tmp_path, out
):
    delivery = {"delivery_id": 1, "delivered_at": datetime(2026, 1, 5)}
    texts = ["header", make_export_line("a"), make_export_line("b", tenure="")]
    lines = (
        delivery | {"line_no": i, "line_text": text} for i, text in enumerate(texts, 1)
    )
    prepare_deliveries(
        spark, write_rows(tmp_path / "lines.parquet", "export_lines", lines), out
    )
    (row,) = (
        StreamTable(spark, f"{out}/incomplete_lines", day_partition("delivered_at"))
        .read()
        .collect()
    )
    assert (row.line_no, row.missing_columns) == (3, ["tenure"])
