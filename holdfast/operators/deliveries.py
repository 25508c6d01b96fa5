"""Parse CSV deliveries of the customer export and upsert them into the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.csv_text import split_line
from holdfast.functions.literals import evaluate_once
from holdfast.functions.values import parse_as
from holdfast.operators.grouping import get_latest_records
from holdfast.schema import EXPORT_TYPES

LINE_KEY = ["delivery_id", "line_no"]
# Orders changes from oldest to newest. Base rows have nulls here, so they sort before any change.
CHANGE_ORDER = ["delivered_at", *LINE_KEY]
HAS_CUSTOMER = "customer_id != ''"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and empty lines."""
    return lines.filter("line_no > 1 AND line_text != ''")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding `status` and the 21 export columns.

    A line without exactly 21 fields is 'malformed' and all its values are null. In an 'ok' line,
    empty fields and numeric fields that cannot be parsed as their type are null.
    """
    tokenized = lines.selectExpr(
        "*", f"{evaluate_once(split_line('line_text'))} AS fields"
    )
    validated = tokenized.selectExpr(
        *lines.columns,
        f"if(array_size(fields) = {len(EXPORT_TYPES)}, fields, NULL) AS fields",
    )
    raw_fields = validated.selectExpr(
        *lines.columns,
        "if(fields IS NULL, 'malformed', 'ok') AS status",
        *(f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(EXPORT_TYPES)),
    )
    return raw_fields.selectExpr(
        *lines.columns,
        "status",
        *(f"{parse_as(name, dtype)} AS {name}" for name, dtype in EXPORT_TYPES.items()),
    )


def base_customers(export: DataFrame) -> DataFrame:
    """Return each customer's last row in a full export, using the customer table schema."""
    return get_latest_records(
        export.filter(HAS_CUSTOMER), ["customer_id"], ["row_id"]
    ).selectExpr(
        *EXPORT_TYPES,
        "CAST(NULL AS timestamp_ntz) AS delivered_at",
        "bigint(NULL) AS delivery_id",
        "bigint(NULL) AS line_no",
        "true AS in_base",
    )


def customer_changes(lines: DataFrame) -> DataFrame:
    """Convert parseable delivery lines to change records, using the customer table schema."""
    parsed = parse_lines(filter_data_lines(lines)).filter(HAS_CUSTOMER)
    return parsed.selectExpr(*EXPORT_TYPES, *CHANGE_ORDER, "false AS in_base")


def merge_customers(rows: DataFrame) -> DataFrame:
    """Keep the latest record per customer, regardless of arrival order or duplicate changes."""
    return get_latest_records(
        rows, ["customer_id"], CHANGE_ORDER, in_base="bool_or(in_base)"
    )


def with_origin(customers: DataFrame) -> DataFrame:
    """Label merged customers with their `origin`: base, updated or inserted."""
    return customers.selectExpr(
        *EXPORT_TYPES,
        "CASE WHEN delivery_id IS NULL THEN 'base' WHEN in_base THEN 'updated' "
        "ELSE 'inserted' END AS origin",
        "delivery_id",
    )
