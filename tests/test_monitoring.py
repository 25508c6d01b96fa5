"""Tests for sampled and approximate monitoring results, and for all monitoring job outputs."""

import json
import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from holdfast.errors import MissingInput
from holdfast.functions import tails
from holdfast.operators import associations, population
from holdfast.operators.counts import value_counts
from holdfast.operators.drift import SIDES, feature_drift
from holdfast.plans import monitor, report, retrain, score
from holdfast.queries import drift, drift_sql, quality, quality_sql
from holdfast.schema import (
    ADD_ONS,
    DEFAULT_FEATURE_ROLES,
    CONTRACTS,
    NUMERIC,
    PAYMENT_METHODS,
)
from holdfast.settings import DriftSettings
from holdfast.sources.registry import Registry
from holdfast.sources.tables import load_all
from tests.comparing import assert_same_rows, run_sql
from tests.samples import read_rows, collect_rows, write_folder, write_rows

_YES_SHARES = {
    **{
        "partner": 0.35,
        "dependents": 0.2,
        "phone_service": 0.9,
        "multiple_lines": 0.45,
    },
    **dict(zip(ADD_ONS, (0.15, 0.2, 0.18, 0.12, 0.4, 0.38)), paperless_billing=0.75),
}
# Expected category proportions in the shifted population.
SHIFTED_SHARES = {
    **{name: {"Yes": share} for name, share in _YES_SHARES.items()},
    "gender": {"Male": 0.505},
    "senior_citizen": {1: 0.35},
    "internet_service": {"Fiber optic": 0.7, "DSL": 0.2, "No": 0.1},
    "contract": dict(zip(CONTRACTS, (0.8, 0.12, 0.08))),
    "payment_method": dict(zip(PAYMENT_METHODS, (0.5, 0.15, 0.2, 0.15))),
}


def index_by_feature(rows: list[dict], column: str) -> dict:
    return {row["feature"]: row[column] for row in rows}


def assert_share(mask, expected: float) -> None:
    assert abs(np.mean(mask) - expected) < 5 * math.sqrt(
        expected * (1 - expected) / len(mask)
    )


def test_tail_probabilities_match_statistical_tables():
    assert tails.normal_tail(-1.959964) == pytest.approx(0.05, rel=1e-5)
    assert tails.kolmogorov_tail(1.358099) == pytest.approx(0.05, rel=1e-5)
    assert tails.kolmogorov_tail(0) == tails.chi_square_tail(0, 0) == 1
    reference_values = [
        (3.841459, 1, 0.05),
        (3.940299, 10, 0.95),
        (135.8067, 100, 0.01),
    ]
    for statistic, dof, p_value in reference_values:
        assert tails.chi_square_tail(statistic, dof) == pytest.approx(p_value, rel=1e-5)


def test_shifted_population_matches_expected_distributions(spark):
    customers = population.skewed_customers(spark, 50_000).toPandas()
    has_internet = customers.internet_service != "No"
    has_phone = customers.phone_service == "Yes"
    eligible = dict.fromkeys(ADD_ONS, has_internet) | {"multiple_lines": has_phone}
    for name, shares in SHIFTED_SHARES.items():
        values = (
            customers[name][eligible[name]] if name in eligible else customers[name]
        )
        for value, share in shares.items():
            assert_share(values == value, share)
    assert set(customers[~has_internet].streaming_tv) == {"No internet service"}
    assert set(customers[~has_phone].multiple_lines) == {"No phone service"}
    assert_share(
        (customers.partner == "Yes") & (customers.senior_citizen == 1), 0.35 * 0.35
    )
    assert_share(customers.tenure >= 10, math.exp(-1))
    assert_share(customers.monthly_charges > 105, tails.normal_tail(1) / 2)
    assert (
        customers.tenure.max() == 72
        and customers.monthly_charges.between(20, 120).all()
    )
    charge_ratio = customers.total_charges / (
        customers.tenure * customers.monthly_charges
    )
    assert charge_ratio.dropna().between(0.849, 1.151).all()


def test_generated_customer_depends_only_on_customer_no(spark, small):
    generated_df = drift.generate_skewed_customers(spark, small)
    row_count = len(read_rows(small, "train_set"))
    larger_df = population.skewed_customers(spark, 3 * row_count)
    assert_same_rows(generated_df, larger_df.where(f"customer_no <= {row_count}"))


def test_detects_drift_in_shifted_population(spark, medium):
    rows = collect_rows(drift.drift_check_generated(spark, medium))
    drifted = index_by_feature(rows, "drifted")
    assert {row["status"] for row in rows} == {"drift_detected"} and len(drifted) == 23
    assert drifted["tenure"] and drifted["contract"] and not drifted["gender"]
    train = read_rows(medium, "train_set")
    scores = index_by_feature(rows, "score")
    tol = 5 / math.sqrt(len(train))
    tenures = np.sort([row["tenure"] for row in train])
    quantile_levels = (np.arange(len(train)) + 0.5) / len(train)
    expected = np.minimum(-10 * np.log(1 - quantile_levels), 72) // 1
    assert scores["tenure"] == pytest.approx(
        abs(tenures - expected).mean() / tenures.std(), abs=tol
    )
    for name in ("contract", "internet_service", "payment_method"):
        reference = {
            value: n / len(train)
            for value, n in Counter(row[name] for row in train).items()
        }
        distributions = (reference, SHIFTED_SHARES[name])
        js_divergence = sum(
            share
            * math.log(2 * share / sum(dist.get(value, 0) for dist in distributions))
            / 2
            for shares in distributions
            for value, share in shares.items()
        )
        assert scores[name] == pytest.approx(math.sqrt(js_divergence), abs=tol)


def test_sample_is_unbiased_and_ignores_order_and_duplicates(spark, medium, tmp_path):
    live = read_rows(medium, "live_set")
    sample = drift.sample_current_rows(spark, medium).toArrow()
    ids = sample["record_id"].to_pylist()
    assert sample["sample_no"].to_pylist() == list(range(1, 501)) and ids == sorted(
        set(ids)
    )
    assert_share(np.array(ids) < np.median([row["record_id"] for row in live]), 0.5)
    write_rows(tmp_path / "live_set.parquet", "live_set", live[::-1] + live[:100] * 30)
    assert_same_rows(drift.sample_current_rows(spark, str(tmp_path)), sample)


def test_sampled_drift_check_matches_full_check_on_sample(spark, medium, tmp_path):
    sample_ids = {
        row.record_id for row in drift.sample_current_rows(spark, medium).collect()
    }
    live_by_id = {row["record_id"]: row for row in read_rows(medium, "live_set")}
    data_dir = write_folder(
        tmp_path, medium, live_set=[live_by_id[key] for key in sample_ids]
    )
    expected = run_sql(drift_sql.DRIFT_CHECK_PRODUCTION, data_dir)
    assert_same_rows(drift.drift_check_sampled(spark, medium), expected)


def test_sampled_check_reports_sample_size_and_other_jobs_use_all_rows(
    spark, small, out
):
    train_path = f"{small}/train_set.parquet"
    live_path = f"{small}/live_set.parquet"
    sampled = monitor.check_drift(spark, train_path, live_path, out, sample_rows=20)
    assert sampled.report["sample_rows"] == 20 >= sampled.table.first().current_count
    rows_with_tenure = [
        row for row in read_rows(small, "live_set") if row["tenure"] is not None
    ]
    weekly_df = monitor.backfill_drift(spark, train_path, live_path, out).table.where(
        "feature = 'tenure'"
    )
    assert sum(week.current_count for week in weekly_df.collect()) == sum(
        row["seen_at"] is not None for row in rows_with_tenure
    )
    export_path = f"{small}/subscribers.parquet"
    lines_path = f"{small}/export_lines.parquet"
    retrain.retrain_on_drift(
        spark, export_path, lines_path, train_path, Registry(spark, small), out
    )
    counts = index_by_feature(read_rows(out, "feature_drift"), "current_count")
    assert counts["tenure"] == len(read_rows(out, "fresh_features"))


def test_drift_backfill_accepts_request_features(spark, small, out):
    features_df = score.extract_features(
        spark, f"{small}/score_requests.parquet", small, out
    ).table
    paths = (f"{small}/train_set.parquet", f"{out}/request_features.parquet")
    weeks = (
        monitor.backfill_drift(spark, *paths, out)
        .table.where("feature = 'tenure'")
        .collect()
    )
    record_count = features_df.select("record_id").distinct().count()
    assert len(weeks) > 1 and sum(week.current_count for week in weeks) == record_count


def test_adaptive_drift_uses_significance_tests_for_small_reference(spark, small):
    datasets = dict(
        zip(SIDES, load_all(spark, small, "train_set", "test_set").values())
    )
    drift_df = feature_drift(
        value_counts(datasets, DEFAULT_FEATURE_ROLES),
        DEFAULT_FEATURE_ROLES,
        DriftSettings(adaptive=True),
    )
    sql_by_method = {
        "ks": drift_sql.DRIFT_KS_TEST,
        "chi_square": drift_sql.DRIFT_CHI_SQUARE,
        "z_test": drift_sql.DRIFT_Z_TEST,
    }
    expected = {
        (method, row["feature"]): (
            pytest.approx(row["p_value"], abs=1e-6),
            row["drifted"],
        )
        for method, sql in sql_by_method.items()
        for row in run_sql(sql, small).to_pylist()
        if row["current_set"] == "test_set"
    }
    rows = drift_df.collect()
    assert {row.method for row in rows} == set(sql_by_method)
    assert all(
        (row.score, row.drifted) == expected[row.method, row.feature] for row in rows
    )


def test_approximate_distances_stay_within_tolerance_with_outliers(
    spark, medium, tmp_path
):
    live = [row | {"num_services": None} for row in read_rows(medium, "live_set")]
    live += [live[0] | {"total_charges": 1e15, "monthly_charges": -1e9}]
    train = [row | {"tenure": 7} for row in read_rows(medium, "train_set")]
    data_dir = write_folder(tmp_path, medium, train_set=train, live_set=live)
    exact = index_by_feature(
        run_sql(drift_sql.DRIFT_CHECK_PRODUCTION, data_dir).to_pylist(), "score"
    )
    actual = index_by_feature(
        collect_rows(drift.drift_distance_approx(spark, data_dir)), "score"
    )
    expected = {name: exact[name] for name in DEFAULT_FEATURE_ROLES.continuous}
    assert actual.pop("num_services") is expected.pop("num_services") is None
    assert actual == pytest.approx(expected, abs=0.008, rel=0.0021)


def test_approximate_summary_is_close_to_exact_summary(spark, medium):
    live = read_rows(medium, "live_set")
    summaries = collect_rows(quality.numeric_summary_approx(spark, medium))
    assert {summary["feature"] for summary in summaries} == set(NUMERIC)
    for summary in summaries:
        values = np.array([row[summary["feature"]] for row in live], float)
        values = values[np.isfinite(values)]
        exact = (len(values), values.min(), values.max())
        assert (
            summary["value_count"],
            summary["min_value"],
            summary["max_value"],
        ) == exact
        assert summary["distinct_count"] == pytest.approx(len(set(values)), rel=0.03)
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert np.mean(values < summary[name]) <= quantile + 0.01
            assert np.mean(values <= summary[name]) >= quantile - 0.01


def test_correlations_match_sql_when_ranks_exceed_broadcast_limit(spark, small):
    tables = load_all(spark, small, "train_set", "live_set")
    actual_df = associations.correlations(tables, NUMERIC, max_broadcast=3)
    assert_same_rows(actual_df, run_sql(quality_sql.NUMERIC_CORRELATIONS, small))


def test_drift_check_compares_common_features_and_writes_reports(
    spark, small, tmp_path, out
):
    reference_path = f"{small}/train_set.parquet"
    current_path = f"{tmp_path}/current"
    with pytest.raises(MissingInput, match="current"):
        monitor.check_drift(spark, reference_path, current_path, out)
    train_df = spark.read.parquet(reference_path)
    train_df.selectExpr("tenure + 30 AS tenure", "gender", "0 AS churn").write.parquet(
        current_path
    )
    assert monitor.check_drift(spark, reference_path, current_path, out).failure
    summary = json.loads(Path(out, monitor.SUMMARY_FILE).read_text())
    assert (summary["status"], summary["drift_share"]) == ("drift_detected", 0.5)
    drifted = index_by_feature(read_rows(out, "feature_drift"), "drifted")
    assert drifted == {"tenure": True, "gender": False}
    assert (
        len(read_rows(out, "numeric_summary"))
        == len(read_rows(out, "categorical_summary"))
        == 2
    )


def test_backfill_overwrites_only_affected_week(spark, small, tmp_path, out):
    def backfill_tenure_counts(current_path: str) -> dict:
        history_df = monitor.backfill_drift(
            spark, f"{small}/train_set.parquet", current_path, out
        ).table
        tenure_df = history_df.where("feature = 'tenure'")
        return dict(tenure_df.select("week_start", "current_count").collect())

    before = backfill_tenure_counts(f"{small}/live_set.parquet")
    record = next(
        row for row in read_rows(small, "live_set") if row["seen_at"] and row["tenure"]
    )
    week_start = record["seen_at"].date() - timedelta(record["seen_at"].weekday())
    single_record_path = write_rows(tmp_path / "week.parquet", "live_set", [record])
    assert (
        backfill_tenure_counts(single_record_path) == before | {week_start: 1} != before
    )


def test_report_includes_all_sections_and_escapes_html(spark, small, tmp_path, out):
    # Use a synthetic category containing HTML to check escaping.
    live = [row | {"gender": "<script>"} for row in read_rows(small, "live_set")]
    current_path = write_rows(tmp_path / "live.parquet", "live_set", live)
    report.write_report(spark, f"{small}/train_set.parquet", current_path, out)
    document = json.loads(Path(out, "monitoring_report.json").read_text())
    html = Path(out, "monitoring_report.html").read_text()
    row_counts = {
        name: len(section)
        for name, section in document.items()
        if isinstance(section, list)
    }
    assert list(row_counts.values()) == [1, 23, 2, 46, 14, 32, 84, 42, 240]
    assert html.count("<table>") == len(row_counts)
    assert "&lt;script&gt;" in html and "<script>" not in html


def test_report_metrics_match_drift_check(spark, small):
    metrics = collect_rows(quality.monitoring_report(spark, small))
    key_counts = Counter(
        (row["section"], row["subject"], row["measure"]) for row in metrics
    )
    scores = {
        row["subject"]: row["value"] for row in metrics if row["measure"] == "score"
    }
    expected = index_by_feature(
        run_sql(drift_sql.DRIFT_CHECK_PRODUCTION, small).to_pylist(), "score"
    )
    assert max(key_counts.values()) == 1 and scores == pytest.approx(expected)
