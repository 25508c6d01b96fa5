"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.models import serving
from holdfast.models.encoding import Term
from holdfast.models.model import Model
from holdfast.models.scoring import scores_by_model
from holdfast.operators import deliveries, requests
from holdfast.operators.group_drift import jensen_shannon_by_group
from holdfast.operators.population import skewed_customers
from holdfast.queries.catalogue import QUERIES
from holdfast.settings import DEFAULTS
from holdfast.sources.registry import Registry
from holdfast.sources.tables import load


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def stored_plans(spark, plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame that a job checkpoints or writes."""
    plans = {"checkpointed": [], "written": []}
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def capture_checkpoint(df):
        plans["checkpointed"].append(plan_of(df))
        return original_checkpoint(df)

    def capture_write(df):
        plans["written"].append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_checkpoint)
    monkeypatch.setattr(df_class, "write", property(capture_write))
    return plans


def test_both_splits_reuse_cached_data_without_shuffle(spark, small, stored_plans):
    QUERIES["prepare_training_data"](spark, small)
    assert len(stored_plans["written"]) == 2
    for plan in stored_plans["written"]:
        assert "InMemoryTableScan" in plan and "Exchange" not in plan


def test_export_lines_are_parsed_once_for_both_outputs(spark, small, stored_plans):
    QUERIES["ingest_export_lines"](spark, small)
    assert [plan.count("split(") for plan in stored_plans["checkpointed"]] == [1]
    assert ["FileScan" in plan for plan in stored_plans["written"]] == [False, False]


def test_group_drift_uses_salted_join_for_skewed_category(spark, plan_of):
    counts_df = spark.range(1000).selectExpr(
        "'contract' AS feature",
        "'Two year' AS category",
        "double(NULL) AS value",
        "1L AS n",
        "id = 0 AS is_reference",
        "nullif(id, 0) AS caller",
    )
    assert re.search(
        r"Left keys .*salt", plan_of(jensen_shannon_by_group(counts_df, ["caller"]))
    )


def test_requests_are_scored_without_shuffle_or_python_udfs(spark, small, plan_of):
    model = Registry(spark, small).load_served(DEFAULTS.serving.model_name).model
    plan = plan_of(
        serving.answer_calls(load(spark, small, "score_requests"), model, 64.76, 500)
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_on_parsed_columns_do_not_repeat_parsing(spark, small, plan_of):
    parsed_df = requests.parse_bodies(load(spark, small, "score_requests"))
    filtered_df = requests.with_verdict(parsed_df, 500).filter("verdict = 'accepted'")
    assert plan_of(filtered_df).count("from_json") == plan_of(parsed_df).count(
        "from_json"
    )
    changes_df = deliveries.customer_changes(load(spark, small, "export_lines"))
    assert plan_of(changes_df).count("split(") == 1


def test_serving_stage_validates_once_and_builds_ids_without_regex(
    spark, small, stored_plans
):
    QUERIES["serve_chosen_stage"](spark, small)
    assert [plan.count("filter(records") for plan in stored_plans["checkpointed"]] == [
        1
    ]
    assert ["regexp_replace" in plan for plan in stored_plans["written"]] == [False]


def test_linear_models_are_compared_without_python_udfs(spark, small, plan_of):
    models = {
        c: Model("logistic_regression", c, (Term("tenure", weight=c),))
        for c in (0.1, 1.0)
    }
    assert "Python" not in plan_of(
        scores_by_model(load(spark, small, "test_set"), models, "c")
    )


def test_chi_square_totals_are_broadcast_with_auto_broadcast_disabled(
    spark, small, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in plan_of(QUERIES["drift_chi_square"](session, small))


def test_customers_are_generated_without_shuffle(spark, plan_of):
    assert "Exchange" not in plan_of(skewed_customers(spark, 10**12))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, plan_of):
    plan = plan_of(QUERIES["confusion_matrix"](spark, small))
    assert "EqualTo(split_name,test)" in plan and "row_id" not in plan


@pytest.mark.parametrize(
    "name", ["select_best_model", "drift_ks_test", "numeric_summary"]
)
def test_windows_are_partitioned_by_slice(spark, small, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("slice" in window for window in windows)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)
