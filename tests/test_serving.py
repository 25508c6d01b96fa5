"""Tests for model resolution, prediction output, and batch customer scoring jobs."""

import hashlib
import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from holdfast.errors import MissingModel
from holdfast.functions.risk import prediction_id
from holdfast.models.model import Model, save_model
from holdfast.models.reasons import top_reasons
from holdfast.plans import evaluate, score
from holdfast.queries import serving
from holdfast.schema import FEATURES, NUMERIC
from holdfast.settings import DEFAULTS, GateSettings, ServingSettings
from holdfast.sources.registry import Registry
from holdfast.sources.tables import load, create_local_df
from tests.samples import RECORD, make_export_line, read_rows, collect_rows, write_rows

NAME = DEFAULTS.serving.model_name


def test_corrupt_model_falls_back_to_local_and_reports_source(
    spark, small, out, caplog
):
    registry = Registry(spark, f"{out}/registry")
    requests_path = f"{small}/score_requests.parquet"
    save_model(spark, Model("logistic_regression", -3.0), f"{out}/model")
    registry.stage(
        create_local_df(spark, [{"location": f"{out}/model"}], "location string"), NAME
    )
    staging = replace(DEFAULTS, serving=ServingSettings(stage="Staging"))
    (summary,) = score.serve_stage(
        spark, requests_path, small, registry, out, staging
    ).table.collect()
    assert (
        summary[2:5] == ("1", "Staging", "registry")
        and summary.low_risk_count == summary.total > 0
    )

    for part_file in Path(out, "model").rglob("part-*.parquet"):
        part_file.write_text("damaged on purpose")
    with pytest.raises(MissingModel, match=NAME):
        registry.load_served(NAME, "Staging")
    save_model(spark, Model("logistic_regression", 3.0), registry.fallback_path)
    (summary,) = score.serve_stage(
        spark, requests_path, small, registry, out, staging
    ).table.collect()
    assert (
        summary[2:5] == ("local", "Production", "local")
        and summary.high_risk_count == summary.total
    )
    assert {row["model_source"] for row in read_rows(out, "served_predictions")} == {
        "local"
    }
    assert "cannot be served" in caplog.text


def test_serve_stage_deduplicates_requests_and_skips_invalid_ones(
    spark, small, tmp_path, out
):
    # Synthetic requests, intentionally duplicated or malformed.
    cases = [
        *2 * [(1, "/predict", RECORD)],
        (1, "/predict", RECORD | {"tenure": 3}),
        (None, "/predict", RECORD),
        *2 * [(2, "/predict/batch", {"customers": [RECORD, RECORD]})],
        (3, "/predict/batch", {"customers": [RECORD, 1]}),
        (4, "/predict/batch", {"customers": [RECORD, RECORD | {"tenure": None}]}),
        (5, "/predict/batch", {"customers": []}),
        (6, "/predict/batch", None),
        (7, "/predict", ""),
        (8, None, RECORD),
    ]
    requests = [
        {
            "request_id": request_id,
            "endpoint": endpoint,
            "body": body and json.dumps(body),
        }
        for request_id, endpoint, body in cases
    ]
    requests_path = write_rows(tmp_path / "calls.parquet", "score_requests", requests)
    (summary,) = score.serve_stage(
        spark, requests_path, small, Registry(spark, small), out
    ).table.collect()
    predictions = read_rows(out, "served_predictions")
    counts = Counter((row["request_id"], row["record_no"]) for row in predictions)
    assert (
        counts == {(1, 1): 2, (None, 1): 1, (2, 1): 1, (2, 2): 1} and summary.total == 5
    )


def test_prediction_id_is_md5_uuid_of_non_null_parts(spark):
    (actual,) = (
        spark.range(1).selectExpr(prediction_id("id", "'modèle'", "int(NULL)")).first()
    )
    md5 = hashlib.md5("0:modèle".encode()).hexdigest()
    assert actual == f"{md5[:8]}-{md5[8:12]}-3{md5[13:16]}-8{md5[17:20]}-{md5[20:]}"


def test_score_report_has_totals_and_loyal_customers_are_not_high_risk(
    spark, small, tmp_path, out
):
    loyal_customer = RECORD | {
        "tenure": 66,
        "Contract": "Two year",
        "TotalCharges": 5360.0,
    }
    request = {
        "request_id": 1,
        "endpoint": "/predict/batch",
        "received_at": datetime(2026, 2, 2),
    }
    requests = [
        request | {"body": json.dumps({"customers": [loyal_customer, loyal_customer]})}
    ]
    requests_path = write_rows(tmp_path / "calls.parquet", "score_requests", requests)
    report = score.score_requests(
        spark, requests_path, small, Registry(spark, small), out
    ).report
    assert (report["total"], report["high_risk_count"]) == (2, 0)
    assert report["model_source"] == "registry" and report["processing_time_ms"] > 0


def test_risk_table_updates_after_deliveries_and_promotions(
    spark, small, tmp_path, out
):
    registry = Registry(spark, f"{out}/registry", small)
    export_path = f"{small}/subscribers.parquet"

    def score_delivery(delivery_id: int, *texts: str) -> dict:
        delivery = {
            "delivery_id": delivery_id,
            "delivered_at": datetime(2026, 1, delivery_id),
        }
        lines = (
            delivery | {"line_no": i, "line_text": text}
            for i, text in enumerate(texts, 2)
        )
        path = write_rows(tmp_path / f"{delivery_id}.parquet", "export_lines", lines)
        risk_df = score.score_customers(
            spark, export_path, path, small, registry, out
        ).table
        return {row["customer_id"]: row for row in collect_rows(risk_df)}

    first = score_delivery(1, make_export_line("a"), make_export_line("b", tenure=999))
    rejected = {
        row["customer_id"]: row["problems"]
        for row in read_rows(out, "rejected_customers")
    }
    assert (first["a"]["status"], rejected["b"]) == ("scored", [("tenure", "range")])
    lenient = replace(DEFAULTS, gate=GateSettings(0, 0, 0))
    promoted = evaluate.evaluate_and_promote(
        spark, small, registry, out, lenient
    ).report
    second = score_delivery(
        2, make_export_line("a", churn="Yes"), make_export_line("b")
    )
    assert "a" not in second and second["b"]["status"] == "scored"
    assert {row["model_version"] for row in second.values()} == {
        None,
        promoted["version_no"],
    }


def reference_reasons(
    row: dict, train_rows: list[dict], model: Model, trees: list
) -> list[tuple]:
    def encode_feature(record: dict, feature: str, category: str) -> float:
        return (
            record[feature] if feature in NUMERIC else str(record[feature]) == category
        )

    def margin(record: dict) -> float:
        total = sum(
            t.weight * (encode_feature(record, *t[:2]) - t.center) / t.spread
            for t in model.terms
        )
        for nodes in trees:
            node = nodes[0]
            while node["leaf"] is None:
                is_below = (
                    encode_feature(record, node["feature"], node["category"])
                    < node["threshold"]
                )
                node = nodes[node["low" if is_below else "high"]]
            total += node["leaf"]
        return total

    effects = []
    for name in FEATURES:
        values = [train_row[name] for train_row in train_rows]
        counts = (
            {np.mean(values): len(train_rows)} if name in NUMERIC else Counter(values)
        )
        baseline = sum(
            margin(row | {name: value}) * n for value, n in counts.items()
        ) / len(train_rows)
        effects.append((baseline - margin(row), name))
    return [
        (name, pytest.approx(-delta))
        for delta, name in sorted(effects)[:3]
        if delta < -1e-9
    ]


@pytest.mark.parametrize("model_type", ["logistic_regression", "boosted_trees"])
def test_top_reasons_match_single_feature_ablation(spark, small, model_type):
    registry = Registry(spark, small)
    model = registry.load(registry.find(model_name=NAME, model_type=model_type))
    trees = [] if model.is_linear else model.fetch_trees()["nodes"].to_pylist()
    reasons_df = top_reasons(
        load(spark, small, "test_set"), load(spark, small, "train_set"), model, 3
    )
    reasons = sorted(
        reasons_df.select("row_id", "reason_no", "feature", "effect").collect()
    )
    for row in read_rows(small, "test_set")[:15]:
        expected = reference_reasons(row, read_rows(small, "train_set"), model, trees)
        assert [
            reason[2:] for reason in reasons if reason.row_id == row["row_id"]
        ] == expected


def test_reasons_cover_exactly_the_high_risk_records(spark, small):
    high_risk = (
        serving.score_live_set(spark, small).filter("risk_level = 'HIGH'").collect()
    )
    explained = (
        serving.high_risk_reasons(spark, small).filter("reason_no = 1").collect()
    )
    assert high_risk and sorted(r.record_id for r in explained) == sorted(
        r.record_id for r in high_risk
    )
