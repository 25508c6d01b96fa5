"""Tests for ingesting exports and deliveries, and for the train/test split."""

import csv
import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from holdfast.errors import MissingInput
from holdfast.operators.sampling import holdout_sizes, stratified_folds
from holdfast.plans import ingest, prepare
from holdfast.queries import customers
from holdfast.queries.customers_sql import AUDIT_SUBSCRIBER_ROWS
from holdfast.schema import EXPORT_TYPES, FEATURES, SERVICES
from holdfast.sources.exports import HEADER_NAMES, read_export
from tests.comparing import assert_same_rows, run_sql
from tests.samples import make_export_line, read_rows, collect_rows, write_rows


@pytest.fixture(scope="module")
def prepared(spark, medium):
    return customers.prepare_training_data(spark, medium).toArrow()


def test_keeps_only_complete_rows_and_derives_features(prepared, medium):
    audit = run_sql(AUDIT_SUBSCRIBER_ROWS, medium).to_pylist()
    dropped_ids = {row["row_id"] for row in audit if row["dropped"]}
    raw_by_id = {
        r["row_id"]: r
        for r in read_rows(medium, "subscribers")
        if r["row_id"] not in dropped_ids
    }
    mean_charge = math.fsum(row["monthly_charges"] for row in raw_by_id.values()) / len(
        raw_by_id
    )
    assert prepared.column_names == ["row_id", *FEATURES, "churn", "split_name"]
    assert sorted(prepared["row_id"].to_pylist()) == sorted(raw_by_id)
    for row in prepared.to_pylist():
        source = raw_by_id[row["row_id"]]
        total = float(source["total_charges"])
        months = source["tenure"] + 1
        no_service_values = ("No", "No phone service", "No internet service")
        assert row["churn"] == (source["churn"] == "Yes")
        assert row["avg_monthly_spend"] == (total / months if months else None)
        assert row["monthly_charge_ratio"] == pytest.approx(
            source["monthly_charges"] / mean_charge
        )
        assert row["num_services"] == sum(
            source[name] not in no_service_values for name in SERVICES
        )
        assert row["is_long_term"] == (source["tenure"] > 24)


def test_stratified_split_has_exact_class_sizes(prepared):
    sizes = Counter(
        zip(prepared["split_name"].to_pylist(), prepared["churn"].to_pylist())
    )
    test_size = sizes["test", 0] + sizes["test", 1]
    churn_rate = (sizes["train", 1] + sizes["test", 1]) / len(prepared)
    assert test_size == math.ceil(len(prepared) / 5)
    assert abs(sizes["test", 1] - test_size * churn_rate) <= 0.5


def test_split_is_independent_of_row_order_and_file_layout(
    spark, prepared, medium, tmp_path, out
):
    rows = read_rows(medium, "subscribers")[::-1]
    for part in range(3):
        write_rows(tmp_path / f"export/{part}.parquet", "subscribers", rows[part::3])
    assert_same_rows(
        prepare.prepare_data(spark, f"{tmp_path}/export", out).table, prepared
    )


def test_holdout_sizes_use_largest_remainder_method():
    assert holdout_sizes({0: 5163, 1: 1869}, 0.2) == {0: 1033, 1: 374}
    assert holdout_sizes({0: 1}, 0.2) == {0: 1}
    assert holdout_sizes({}, 0.2) == {}


def test_folds_differ_by_at_most_one_row_per_class(spark):
    df = spark.range(100_003).selectExpr("id AS row_id", "int(id < 7) AS churn")
    fold_expr = stratified_folds(df, {0: 99_996, 1: 7}, 5, seed=42)
    sizes = (
        df.selectExpr("churn", f"{fold_expr} AS fold")
        .groupBy("churn", "fold")
        .count()
        .collect()
    )
    assert sorted(size for _, _, size in sizes) == [1, 1, 1, 2, 2] + [19_999] * 4 + [
        20_000
    ]


def test_rerun_overwrites_all_outputs(spark, small, tmp_path, out):
    prepare.prepare_data(spark, f"{small}/subscribers.parquet", out)
    empty_path = write_rows(tmp_path / "nobody.parquet", "subscribers", [])
    assert prepare.prepare_data(spark, empty_path, out).report["kept_rows"] == 0
    assert read_rows(out, "train_set") == read_rows(out, "test_set") == []
    assert (
        json.loads(Path(out, prepare.METADATA_FILE).read_text())["train_samples"] == 0
    )


def test_csv_export_round_trips(spark, small, tmp_path):
    rows = [
        {
            name: row[name] if row[name] not in ("", math.inf) else None
            for name in EXPORT_TYPES
        }
        for row in read_rows(small, "subscribers")
        if not math.isnan(row["monthly_charges"] or 0)
    ]
    for name, part in (("a.csv", rows[:300]), ("b.csv", rows[300:])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            writer = csv.DictWriter(file, EXPORT_TYPES)
            writer.writeheader()
            writer.writerows(part)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    actual = collect_rows(read_export(session, str(tmp_path)).orderBy("row_id"))
    assert actual == [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def test_maps_csv_columns_by_header_and_rejects_invalid_headers(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    headers = list(HEADER_NAMES.values())
    input_dir.mkdir()
    fields = make_export_line("b", tenure=7).split(",")
    (input_dir / "plain.csv").write_text(
        f"row_id,{','.join(headers)}\n40,{make_export_line('a')}\n"
    )
    reversed_csv = (
        f'{",".join(headers[::-1])},Notes\n{",".join(fields[::-1])},"two\nlines"\n'
    )
    (input_dir / "backwards.csv").write_text(reversed_csv, encoding="utf-8-sig")
    (input_dir / "bare.csv").write_text(make_export_line("c"))
    (input_dir / "short.csv").write_text(f"{','.join(headers[:-1])}\n")
    loaded_df = ingest.load_exports(spark, str(input_dir), out, multiline=True).table
    actual = sorted(
        loaded_df.select("row_id", "customer_id", "tenure", "churn").collect()
    )
    assert actual == [(40, "a", 5, "No"), (41, "b", 7, "No")]
    missing_columns = {
        Path(row["file"]).name: row["lacks"] for row in read_rows(out, "refused_files")
    }
    assert missing_columns == {"bare.csv": headers, "short.csv": ["Churn"]}
    with pytest.raises(MissingInput, match="bare.csv lacks customerID"):
        read_export(spark, str(input_dir))


def write_delivery(directory: Path, delivery_id: int, day: int, *lines: str) -> str:
    metadata = {"delivery_id": delivery_id, "delivered_at": datetime(2026, 1, day)}
    rows = (
        metadata | {"line_no": i, "line_text": line}
        for i, line in enumerate(["header", *lines], 1)
    )
    return write_rows(
        directory / f"delivery-{delivery_id}.parquet", "export_lines", rows
    )


def test_delivery_ingestion_is_idempotent(spark, tmp_path, out):
    first_path = write_delivery(tmp_path, 1, 1, make_export_line("a"), "cut,off")
    for path in (
        first_path,
        write_delivery(tmp_path, 2, 2, make_export_line("a")),
        first_path,
    ):
        loaded_df = ingest.ingest_lines(spark, path, out).table
    actual = sorted(
        loaded_df.select("delivery_id", "line_no", "status", "line_text").collect()
    )
    assert actual == [
        (1, 2, "ok", None),
        (1, 3, "malformed", "cut,off"),
        (2, 2, "ok", None),
    ]


def test_late_or_duplicate_delivery_does_not_overwrite_newer_data(
    spark, small, tmp_path, out
):
    base_row = read_rows(small, "subscribers")[0] | {"customer_id": "a"}
    export_path = write_rows(tmp_path / "export.parquet", "subscribers", [base_row])
    newer_path = write_delivery(tmp_path, 1, 9, make_export_line("a", tenure=30))
    older_path = write_delivery(
        tmp_path,
        2,
        3,
        make_export_line("a", tenure=20),
        make_export_line("b", tenure=1),
    )
    for path in (newer_path, older_path, older_path):
        merged_df = ingest.merge_deliveries(spark, export_path, path, out).table
    actual = sorted(
        merged_df.select("customer_id", "tenure", "origin", "delivery_id").collect()
    )
    assert actual == [("a", 30, "updated", 1), ("b", 1, "inserted", 2)]


def test_data_check_reports_missing_column(spark, small, tmp_path, out):
    train_df = spark.read.parquet(f"{small}/train_set.parquet").drop("num_services")
    train_df.write.parquet(f"{tmp_path}/train_set.parquet")
    with pytest.raises(MissingInput, match="num_services"):
        prepare.check_data(spark, str(tmp_path), out)
