"""JSON parsing, validation and feature extraction for raw scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions import json_text
from holdfast.functions.features import derived_columns
from holdfast.functions.literals import is_in, literal, evaluate_once
from holdfast.functions.rules import parse_or_default, validation_error
from holdfast.schema import FIELDS

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
ENDPOINTS = (SINGLE_ENDPOINT, BATCH_ENDPOINT)
VERDICTS = ("accepted", "malformed", "bad_size", "bad_record")

_BATCH_KEY = "customers"
_RECORD_KEYS = [field.source_name for field in FIELDS]
_RECORD_SCHEMA = ", ".join(f"{key} string" for key in _RECORD_KEYS)


def _validation_error_exprs(record: str) -> dict[str, str]:
    return {
        f.source_name: validation_error(f, f"{record}.{f.source_name}") for f in FIELDS
    }


def _is_valid(record: str) -> str:
    return f"(coalesce({', '.join(_validation_error_exprs(record).values())}) IS NULL)"


def _with_parsed_object(
    df: DataFrame, alias: str, frame_expr: str, unless: str
) -> DataFrame:
    """Add the single JSON object in `frame_expr` as `alias`. Skip parsing where `unless` holds."""
    framed = df.selectExpr("*", f"if({unless}, NULL, {frame_expr}) AS frame")
    return framed.selectExpr(
        *df.columns, f"{json_text.extract_single_object('frame')} AS {alias}"
    )


def filter_by_endpoint(
    requests: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Keep requests to the given endpoints."""
    return requests.filter(is_in("endpoint", endpoints))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each body into `records`, an array of structs of raw strings, null for missing keys.

    `records` is null if the body is not a single strict JSON object, or is a batch without a
    customers array. A non-object element of that array is treated as a record with no keys.
    """
    columns = requests.columns
    normalized = requests.selectExpr("*", f"{json_text.normalize_json('body')} AS text")
    is_single = f"endpoint = {literal(SINGLE_ENDPOINT)}"
    customers = f"plain_batch.{_BATCH_KEY}"
    # A batch containing only objects is parsed in one pass. Others fall back to parsing as strings.
    as_structs = json_text.parse_framed(
        "text", [_BATCH_KEY], f"array<struct<{_RECORD_SCHEMA}>>"
    )
    as_strings = json_text.parse_framed("text", [*_RECORD_KEYS, _BATCH_KEY])
    batches = _with_parsed_object(
        normalized, "plain_batch", as_structs, unless=is_single
    )
    documents = _with_parsed_object(
        batches, "document", as_strings, unless=f"{customers} IS NOT NULL"
    )
    single_expr = (
        f"array(struct({', '.join(f'document.{key}' for key in _RECORD_KEYS)}))"
    )
    elements = f"{json_text.parse('text', f'{_BATCH_KEY} array<string>')}.{_BATCH_KEY}"
    batch_expr = f"transform({elements}, element -> {json_text.parse('element', _RECORD_SCHEMA)})"
    records_expr = (
        f"CASE WHEN {is_single} AND document IS NOT NULL THEN {single_expr} "
        f"WHEN {customers} IS NOT NULL THEN {customers} "
        f"WHEN startswith(document.{_BATCH_KEY}, '[') THEN {batch_expr} END"
    )
    return documents.selectExpr(*columns, f"{evaluate_once(records_expr)} AS records")


def with_verdict(parsed: DataFrame, max_records: int) -> DataFrame:
    """Add `record_count`, `invalid_records` and `verdict`. Any invalid record fails the request."""
    with_counts = parsed.selectExpr(
        "*",
        "array_size(records) AS record_count",
        f"array_size(filter(records, record -> NOT {_is_valid('record')})) AS invalid_records",
    )
    return with_counts.selectExpr(
        "*",
        "CASE WHEN record_count IS NULL THEN 'malformed' "
        f"WHEN record_count = 0 OR record_count > {max_records} THEN 'bad_size' "
        "WHEN invalid_records > 0 THEN 'bad_record' ELSE 'accepted' END AS verdict",
    )


def violations_expr(records: str = "records") -> str:
    """Return a SQL expression listing a request's violations as (record_no, field, problem)."""
    checks = ", ".join(
        f"named_struct('record_no', place + 1, 'field', {literal(key)}, 'problem', {error_expr})"
        for key, error_expr in _validation_error_exprs("record").items()
    )
    failed_checks = f"filter(array({checks}), rule -> rule.problem IS NOT NULL)"
    return f"flatten(transform({records}, (record, place) -> {failed_checks}))"


def violations(parsed: DataFrame) -> DataFrame:
    """Return one row per validation error in each record of a well-formed body."""
    return parsed.selectExpr("request_id", f"inline({violations_expr()})")


def explode_records(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode to one row per record, with `keep_cols`, a one-based `record_no` and `record`."""
    # An inner explode would add a filter on the array, causing every body to be parsed twice.
    exploded = parsed.selectExpr(
        *keep_cols, "posexplode_outer(records) AS (place, record)"
    )
    return exploded.filter("place IS NOT NULL").selectExpr(
        *keep_cols, "place + 1 AS record_no", "record"
    )


def explode_valid_records(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Apply `explode_records` and keep the valid records, even those from rejected requests."""
    return explode_records(parsed, keep_cols).filter(_is_valid("record"))


def extract_inputs(records: DataFrame) -> DataFrame:
    """Replace a valid `record` with its 19 typed input columns, using defaults for missing keys."""
    inputs = (
        f"{parse_or_default(f, f'record.{f.source_name}')} AS {f.name}" for f in FIELDS
    )
    return records.selectExpr("* EXCEPT (record)", *inputs)


def featurize_records(records: DataFrame, mean_charge: float) -> DataFrame:
    """Replace a valid `record` with the same 23 features used in training."""
    return extract_inputs(records).selectExpr("*", *derived_columns(mean_charge))
