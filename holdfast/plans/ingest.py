"""Ingest the customer export and its incremental CSV deliveries into tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from holdfast.operators import cleaning, deliveries
from holdfast.operators.grouping import union_all
from holdfast.plans.outcome import JobResult
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.commits import AppendTable, UpsertTable
from holdfast.sources.exports import read_csv_export, read_export
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_table, save, save_with_metrics

_LINE_COLUMNS = [*deliveries.LINE_KEY, "delivered_at", "line_text"]


def load_exports(
    spark: SparkSession, export: str, out: str, multiline: bool = False
) -> JobResult:
    """Load CSV files into `subscribers` by header name; list rejected files in `refused_files`."""
    files.require_path(spark, export, "customer export")
    export_df, rejected_files_df = read_csv_export(spark, export, multiline)
    (subscribers_df, load_metrics), (_, rejection_metrics) = run_concurrently(
        spark,
        lambda: save_with_metrics(
            export_df, out, "subscribers", "count(*) AS loaded_rows"
        ),
        lambda: save_with_metrics(
            rejected_files_df, out, "refused_files", "count(*) AS refused_files"
        ),
    )
    return JobResult(subscribers_df, load_metrics | rejection_metrics)


def ingest_lines(spark: SparkSession, lines: str, out: str) -> JobResult:
    """Append valid lines to `raw_customers` and malformed ones, with raw text, to `malformed_lines`.

    Lines already in the target table are skipped, so reloading a delivery is idempotent.
    """
    parsed_df = deliveries.parse_lines(
        deliveries.filter_data_lines(read_table(spark, lines, _LINE_COLUMNS))
    )
    parsed_df = materialize(parsed_df.distinct())
    valid_df = parsed_df.filter("status = 'ok'").drop("line_text")
    malformed_df = parsed_df.filter("status = 'malformed'").select(
        *_LINE_COLUMNS, "status"
    )
    customers_table = AppendTable(spark, f"{out}/raw_customers")
    quarantine_table = AppendTable(spark, f"{out}/malformed_lines")
    run_concurrently(
        spark,
        lambda: customers_table.add_new(valid_df, deliveries.LINE_KEY),
        lambda: quarantine_table.add_new(malformed_df, deliveries.LINE_KEY),
    )
    return JobResult(union_all([customers_table.read(), quarantine_table.read()]))


def merge_deliveries(
    spark: SparkSession, export: str, lines: str, out: str
) -> JobResult:
    """Upsert deliveries into `customers`, seeding the table from a full export if it is missing."""
    changes_df = deliveries.customer_changes(read_table(spark, lines, _LINE_COLUMNS))
    table = UpsertTable(
        spark, f"{out}/customers", ["customer_id"], deliveries.merge_customers
    )
    if not table.exists():
        table.upsert(deliveries.base_customers(read_export(spark, export)))
    table.upsert(deliveries.merge_customers(changes_df))
    return JobResult(deliveries.with_origin(table.read()))


def audit_export(spark: SparkSession, export: str, out: str) -> JobResult:
    """Write the export rows with missing or invalid values to `export_quarantine`."""
    return JobResult(
        save(cleaning.audit_rows(read_export(spark, export)), out, "export_quarantine")
    )
