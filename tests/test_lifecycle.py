"""Test the model lifecycle: registration, quality gates, promotion, step skipping and resuming."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from holdfast.errors import MissingModel
from holdfast.models.model import Model, save_model
from holdfast.plans import evaluate, past_runs, retrain, score, train
from holdfast.queries import training
from holdfast.settings import DEFAULTS, MODEL_TYPES, GateSettings
from holdfast.sources import files
from holdfast.sources.registry import Registry
from holdfast.sources.run_log import read_runs
from tests.samples import (
    SMALL_MODELS,
    get_latest_version_no,
    read_rows,
    collect_rows,
    write_rows,
)

NAME = DEFAULTS.serving.model_name
UNREACHABLE_GATE = GateSettings(min_auc=0.9999)


def get_stages_by_version(registry: Registry) -> dict[int, str]:
    return dict(
        registry.matching(model_name=NAME).select("version_no", "stage").collect()
    )


def test_retraining_resumes_after_failure_and_skips_unchanged_steps(
    spark, medium, out, monkeypatch, caplog
):
    registry = Registry(spark, f"{out}/registry")
    caplog.set_level(logging.INFO, "holdfast")

    def run(settings=SMALL_MODELS, **options) -> tuple[list[str], list[dict]]:
        caplog.clear()
        export = f"{medium}/subscribers.parquet"
        rows = collect_rows(
            retrain.retrain(spark, export, registry, out, settings, **options).table
        )
        return [
            msg.split()[1] for msg in caplog.messages if msg.startswith("running")
        ], rows

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retrain, "evaluate_and_promote", lambda *_: 1 / 0)
        run()
    assert get_stages_by_version(registry) == {1: "Staging"}
    executed_steps, result = run()
    assert executed_steps == ["evaluate"] and result[0]["promoted"]
    assert run() == ([], result)
    assert run(replace(SMALL_MODELS, gate=GateSettings(min_f1=0.5))) == (
        ["evaluate"],
        result,
    )
    assert get_stages_by_version(registry) == {1: "Production"}
    assert not evaluate.check_model(spark, out, registry, out).failure
    assert run(force=True) == (
        ["prepare", "train", "evaluate"],
        [pytest.approx(result[0])],
    )
    assert get_stages_by_version(registry) == {1: "Archived", 2: "Production"}


def test_failed_training_gate_registers_nothing_and_reruns_register_once(
    spark, small, out
):
    registry = Registry(spark, f"{out}/registry")
    strict = replace(SMALL_MODELS, gate=UNREACHABLE_GATE)
    outcome = retrain.retrain(
        spark, f"{small}/subscribers.parquet", registry, out, strict
    )
    assert outcome.failure and not outcome.table.first().promoted
    assert (
        get_stages_by_version(registry) == {}
        and not Path(out, evaluate.METRICS_FILE).exists()
    )
    for _ in range(2):
        assert not train.train_and_register(
            spark, out, registry, out, SMALL_MODELS
        ).failure
    assert get_stages_by_version(registry) == {1: "Staging"}
    logged_runs = {run.model_type: run for run in read_runs(spark, out).collect()}
    assert logged_runs["random_forest"].settings["trees"] == "2"
    assert all(
        0.5 < logged_runs[name].metrics["train_auc"] <= 1 for name in MODEL_TYPES
    )


def test_promotes_and_archives_previous_version_only_when_gate_passes(
    spark, medium, out
):
    registry = Registry(spark, f"{out}/registry", exported=medium)
    before = get_stages_by_version(registry)
    candidate = registry.candidate(NAME)["version_no"]
    strict = replace(DEFAULTS, gate=UNREACHABLE_GATE)
    assert evaluate.evaluate_and_promote(spark, medium, registry, out, strict).failure
    assert get_stages_by_version(registry) == before
    auc = json.loads(Path(out, evaluate.METRICS_FILE).read_text())["test_auc"]
    assert (
        len(read_rows(out, "confusion_matrix")),
        len(read_rows(out, "class_report")),
    ) == (4, 5)

    assert not evaluate.evaluate_and_promote(spark, medium, registry, out).failure
    archived = {
        version: "Archived"
        for version, stage in before.items()
        if stage == "Production"
    }
    assert get_stages_by_version(registry) == before | archived | {
        candidate: "Production"
    }
    assert registry.served(NAME)["description"].startswith(f"AUC: {auc:.4f} | F1: ")


def test_run_scores_jobs_are_idempotent(spark, small, out):
    registry = Registry(spark, out, exported=small)
    scores_path = f"{small}/run_scores.parquet"
    first = collect_rows(past_runs.register_winners(spark, scores_path, registry).table)
    second = collect_rows(
        past_runs.register_winners(spark, scores_path, registry).table
    )
    assert any(row["is_new"] for row in first) and not any(
        row["is_new"] for row in second
    )
    assert len({row["version_id"] for row in second}) == len(second) == len(first)
    assert (
        len(
            {
                past_runs.log_run_metrics(spark, scores_path, out).table.count()
                for _ in range(2)
            }
        )
        == 1
    )
    assert all(row["intercept"] is not None for row in second)


def test_evaluation_skips_staged_versions_without_model_artifacts(spark, small, out):
    registry = Registry(spark, out, exported=small)
    staged = registry.candidate(NAME)["version_no"]
    past_runs.register_winners(spark, f"{small}/run_scores.parquet", registry)
    winner = registry.candidate(NAME)
    assert (
        evaluate.evaluate_and_promote(spark, small, registry, out).report["version_no"]
        == staged
    )
    assert registry.load_served(NAME, "Staging").source == "local"
    options = {"version_no": winner["version_no"]}
    with pytest.raises(MissingModel, match=f"round-{winner['round_id']}"):
        evaluate.evaluate_and_promote(spark, small, registry, out, **options)
    save_model(spark, Model("logistic_regression", 0.0), winner["location"])
    assert (
        evaluate.evaluate_and_promote(spark, small, registry, out).report["test_auc"]
        == 0.5
    )


def test_promotion_is_idempotent(spark, medium, out):
    scores_path = f"{medium}/run_scores.parquet"
    jobs = {
        "test": lambda registry: evaluate.evaluate_and_promote(
            spark, medium, registry, out
        ),
        "scores": lambda registry: past_runs.promote_staged(
            spark, scores_path, registry
        ),
    }
    for name, job in jobs.items():
        registry = Registry(spark, f"{out}/{name}", exported=medium)
        candidate = registry.candidate(NAME)["version_no"]
        report, after = job(registry).report, get_stages_by_version(registry)
        assert after[candidate] == "Production" and "Staging" in after.values()
        rerun_report = job(registry).report
        assert get_stages_by_version(registry) == after
        assert all(
            rerun_report.get(key) == report.get(key)
            for key in ("version_no", "archived_versions")
        )


def test_interrupted_forced_training_leaves_served_model_loadable(
    spark, small, out, monkeypatch
):
    registry = Registry(spark, f"{out}/registry")
    train.train_and_register(spark, small, registry, out, SMALL_MODELS)
    before = registry.load(registry.served(NAME))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        train.train_and_register(spark, small, registry, out, SMALL_MODELS, force=True)
    after = registry.load(registry.served(NAME))
    assert (after.terms, after.node_count) == (before.terms, before.node_count)


def test_saved_auc_check_fails_when_run_is_purged(spark, small, tmp_path, out):
    registry = Registry(spark, small)
    served_version = registry.served(NAME)["version_no"]
    files.write_json(
        spark, f"{out}/metrics.json", {"version_no": served_version, "test_auc": 0.9}
    )
    empty_scores_path = write_rows(tmp_path / "purged.parquet", "run_scores", [])
    outcome = evaluate.check_model(
        spark, small, registry, out, run_scores=empty_scores_path
    )
    assert outcome.report["saved_auc"] is None and "saved_auc" in outcome.failure


def test_serving_uses_fallback_model_or_raises_missing_model(spark, small, out):
    registry = Registry(spark, f"{out}/registry")
    live_path = f"{small}/live_set.parquet"
    with pytest.raises(MissingModel, match=NAME):
        score.score_table(spark, live_path, registry, out)
    save_model(spark, Model("logistic_regression", 0.0), registry.fallback_path)
    for serving_registry in (registry, Registry(spark, small), Registry(spark, small)):
        predictions_df = score.score_table(
            spark, live_path, serving_registry, out
        ).table
    record_count = len({row["record_id"] for row in read_rows(small, "live_set")})
    counts_by_version = dict(predictions_df.groupBy("model_version").count().collect())
    assert counts_by_version == {
        None: record_count,
        serving_registry.served(NAME)["version_no"]: record_count,
    }


def test_score_requests_is_idempotent_and_covers_every_batch_request(spark, small, out):
    requests_path = f"{small}/score_requests.parquet"
    registry = Registry(spark, small)
    ids = []
    for _ in range(2):
        score.score_requests(spark, requests_path, small, registry, out)
        ids.append(
            sorted(row["prediction_id"] for row in read_rows(out, "predictions"))
        )
    totals = read_rows(out, "request_totals")
    rejected = read_rows(out, "refused_requests")
    requests = read_rows(small, "score_requests")
    assert ids[0] == ids[1] and len(set(ids[0])) == sum(row["total"] for row in totals)
    assert sorted(row["request_id"] for row in totals + rejected) == sorted(
        {row["request_id"] for row in requests if row["endpoint"] == "/predict/batch"}
    )
    assert all(row["violations"] for row in rejected if row["verdict"] == "bad_record")


def test_export_without_drift_keeps_served_model(spark, medium):
    (row,) = training.retrain_on_drift(spark, medium).collect()
    assert (row.status, row.retrained, row.promoted) == ("no_drift", False, False)
    assert row.served_version == Registry(spark, medium).served(NAME)["version_no"]


def test_drifted_export_triggers_retraining_and_promotion(spark, medium, tmp_path, out):
    no_internet = [
        row for row in read_rows(medium, "train_set") if row["internet_service"] == "No"
    ]
    reference = write_rows(tmp_path / "reference.parquet", "train_set", no_internet)
    export = f"{medium}/subscribers.parquet"
    lines = f"{medium}/export_lines.parquet"
    registry = Registry(spark, f"{out}/registry", exported=medium)
    outcome = retrain.retrain_on_drift(
        spark, export, lines, reference, registry, out, SMALL_MODELS
    )
    (row,) = outcome.table.collect()
    assert (row.status, row.retrained, row.promoted) == ("drift_detected", True, True)
    assert row.served_version == get_latest_version_no(medium) + 1
