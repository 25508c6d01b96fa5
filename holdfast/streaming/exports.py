"""Streaming preparation of incoming CSV deliveries for the next training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.features import DEFAULT_MEAN_CHARGE
from holdfast.operators import cleaning
from holdfast.operators.deliveries import LINE_KEY, parse_lines
from holdfast.plans.outcome import JobResult
from holdfast.schema import EXPORT_LINES_SCHEMA
from holdfast.settings import DEFAULTS, Settings
from holdfast.streaming.runtime import KeyedStream, append_stream, read_stream


def _prepare_complete_rows(parsed: DataFrame) -> DataFrame:
    passthrough_cols = [*LINE_KEY, "delivered_at", "customer_id"]
    return cleaning.prepare_rows(parsed, passthrough_cols, DEFAULT_MEAN_CHARGE)


def _get_incomplete_rows(parsed: DataFrame) -> DataFrame:
    missing_cols_expr = f"{cleaning.MISSING_COLUMNS} AS missing_columns"
    return parsed.filter(f"NOT {cleaning.IS_COMPLETE}").selectExpr(
        *LINE_KEY, "delivered_at", "line_text", "status", missing_cols_expr
    )


def prepare_deliveries(
    spark: SparkSession, lines: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Append complete lines with their features to `prepared_rows`, others to `incomplete_lines`.

    A stream has no global mean charge, so the charge ratio uses `DEFAULT_MEAN_CHARGE`.
    """
    lines_df = read_stream(spark, lines, EXPORT_LINES_SCHEMA, settings.streams).filter(
        "line_no > 1"
    )
    stream = KeyedStream(parse_lines(lines_df), LINE_KEY, "delivered_at")
    outputs = {
        "prepared_rows": _prepare_complete_rows,
        "incomplete_lines": _get_incomplete_rows,
    }
    return JobResult(
        append_stream(stream, outputs, out, settings.streams)[0].drop("delivered_at")
    )
