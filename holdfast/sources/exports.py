"""Readers for the raw customer export, stored as a Parquet table or CSV files with headers."""

from __future__ import annotations

from codecs import BOM_UTF8
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInput
from holdfast.functions.csv_text import split_line
from holdfast.functions.literals import is_in, literal, evaluate_once
from holdfast.functions.values import parse_as
from holdfast.operators.grouping import aggregate
from holdfast.operators.ordering import with_row_index, running_totals
from holdfast.schema import EXPORT_TYPES, FIELDS, LABEL
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.scratch import materialize, new_scratch_path
from holdfast.sources.tables import (
    create_local_df,
    collect_single_row,
    read_table,
    save_with_metrics,
)

# Maps each column to its CSV header name. The column name itself is also accepted.
HEADER_NAMES = {
    "customer_id": "customerID",
    **{field.name: field.source_name for field in FIELDS},
    LABEL: "Churn",
}
MAX_BROADCAST_BLOCKS = 100_000
# Beyond this file count or header length, headers are read by a Spark scan, not on the driver.
MAX_LISTED_FILES = 1_000
HEADER_BYTES = 16 * 2**10
_OPEN_AT_ONCE = 16
_CSV_ENDINGS = (".csv", ".csv.gz", ".csv.bz2")
_PLACE = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS block",
    "monotonically_increasing_id() AS read_no",
)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as `row_id` and the 21 raw columns, choosing CSV or Parquet by extension.

    Raises `MissingInput` if a CSV header is missing a column, as that file's rows would be lost.
    """
    files.require_path(spark, path, "customer export")
    csv_glob = f"{path}/*{{{','.join(_CSV_ENDINGS)}}}"
    if not path.rstrip("/").endswith(_CSV_ENDINGS) and not files.exists(
        spark, csv_glob
    ):
        return read_table(spark, path, needs=["row_id", *EXPORT_TYPES])
    export_df, rejected_df = read_csv_export(spark, path)
    if rejected := collect_single_row(rejected_df.orderBy("file").limit(1)):
        raise MissingInput(
            f"the header of {rejected['file']} lacks {', '.join(rejected['lacks'])}"
        )
    return export_df


def read_csv_export(
    spark: SparkSession, path: str, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed CSV rows, and each rejected `file` with its missing columns in `lacks`.

    Each file is parsed using its own header. Unknown columns are ignored, and a malformed line
    becomes a row of nulls. A missing `row_id` is set to the line's position across the files in
    name order, offset by the highest existing ID. IDs do not depend on how Spark splits the files,
    so sampling keyed on them is reproducible.

    With `multiline`, quoted fields may contain line breaks, and each file is read by a single task.
    """
    headers = materialize(_read_headers(spark, path))
    rejected_df = headers.filter("size(lacks) > 0").select("file", "lacks")
    lines_df, metrics = save_with_metrics(
        _read_valid_files(spark, path, headers, multiline),
        new_scratch_path(spark),
        "lines",
        "coalesce(max(row_id), 0) AS id",
        "max(if(row_id IS NULL, file, NULL)) AS unnumbered_file",
    )
    # Line counts are only needed up to the last file with a missing row_id.
    lines_to_count_df = lines_df.filter(
        f"file <= {literal(metrics['unnumbered_file'])}"
    )
    # The CSV reader drops headers. The text reader keeps each one as a line with a null row_id.
    header_lines = "0" if multiline else "int(block = 0)"
    blocks_df = aggregate(
        lines_to_count_df,
        ["file", "block"],
        f"min(read_no) + {header_lines} AS first_data_line",
        f"count(*) - {header_lines} AS lines",
    )
    indexed_df, num_blocks = with_row_index(
        blocks_df.selectExpr("*", "0 AS export"), ["file", "block"]
    )
    offsets_df = materialize(running_totals(indexed_df, ["export"], "place", ["lines"]))
    offsets_df = (
        offsets_df.hint("broadcast")
        if num_blocks <= MAX_BROADCAST_BLOCKS
        else offsets_df
    )
    joined_df = lines_df.join(offsets_df, ["file", "block"], "left")
    line_no = "lines_through - lines + read_no - first_data_line + 1"
    export_df = joined_df.filter(
        "row_id IS NOT NULL OR read_no >= first_data_line"
    ).selectExpr(
        f"coalesce(row_id, try_add({metrics['id']}L, {line_no})) AS row_id",
        *(f"{parse_as(name, dtype)} AS {name}" for name, dtype in EXPORT_TYPES.items()),
    )
    return export_df, rejected_df


def _read_valid_files(
    spark: SparkSession, path: str, headers: DataFrame, multiline: bool
) -> DataFrame:
    """Return each line's position, `row_id` and string fields from files with a valid header."""
    stats = collect_single_row(
        headers.selectExpr("count(*) AS files", "coalesce(max(width), 0) AS widest")
    )
    # Prune up to MAX_LISTED_FILES rejected files from the scan; the join filters out the rest.
    rejected_files = (
        headers.filter("size(lacks) > 0").select("file").take(MAX_LISTED_FILES)
    )
    file_filter = (
        f"NOT {is_in('_metadata.file_path', (row.file for row in rejected_files))}"
    )
    if multiline:
        lines_df = _read_multiline_records(spark, path, file_filter, stats["widest"])
    else:
        lines_df = _read_csv_lines(spark, path, file_filter)
    valid_df = headers.filter("size(lacks) = 0")
    valid_df = (
        valid_df.hint("broadcast")
        if stats["files"] <= MAX_BROADCAST_BLOCKS
        else valid_df
    )
    has_expected_width = "get(fields, width) IS NULL AND size(fields) >= width"
    position_cols = ["file", "block", "read_no"]
    checked_df = lines_df.join(valid_df, "file").selectExpr(
        *position_cols, "places", f"if({has_expected_width}, fields, NULL) AS fields"
    )
    return checked_df.selectExpr(
        *position_cols,
        "try_cast(get(fields, places.row_id - 1) AS bigint) AS row_id",
        *(
            f"nullif(get(fields, places.{name} - 1), '') AS {name}"
            for name in EXPORT_TYPES
        ),
    )


def _read_csv_lines(spark: SparkSession, path: str, wanted: str) -> DataFrame:
    lines_df = spark.read.text(path).filter(wanted).selectExpr(*_PLACE, "value")
    return lines_df.selectExpr("* EXCEPT (value)", f"{split_line('value')} AS fields")


def _read_multiline_records(
    spark: SparkSession, path: str, wanted: str, widest: int
) -> DataFrame:
    field_names = [f"field_{i}" for i in range(widest + 1)]
    schema = ", ".join(f"{name} string" for name in field_names)
    records_df = spark.read.csv(
        path, schema, escape='"', multiLine=True, header=True
    ).filter(wanted)
    return records_df.selectExpr(*_PLACE, f"array({', '.join(field_names)}) AS fields")


def _read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the first `line` of each non-empty `file`, avoiding a full scan where possible."""
    listing_df = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    )
    paths = [file for (file,) in listing_df.take(MAX_LISTED_FILES + 1)]
    if len(paths) <= MAX_LISTED_FILES:
        readers = (
            partial(files.read_start, spark, unquote(file), HEADER_BYTES)
            for file in paths
        )
        prefixes = zip(paths, run_concurrently(spark, *readers, at_once=_OPEN_AT_ONCE))
        lines = {
            file: data.splitlines()[0]
            for file, data in prefixes
            if data not in (b"", BOM_UTF8)
        }
        if all(len(line) < HEADER_BYTES for line in lines.values()):
            rows = (
                {"file": file, "line": lines[file].decode(errors="replace")}
                for file in lines
            )
            return create_local_df(spark, rows, "file string, line string").coalesce(1)
    prefixes = spark.read.text(path).selectExpr(*_PLACE, "value").filter("block = 0")
    return aggregate(prefixes, ["file"], "min_by(value, read_no) AS line")


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each header's `width`, column positions (`places`) and missing columns (`lacks`)."""
    strip_bom_expr = r"trim(LEADING '\uFEFF' FROM line) AS line"
    names_expr = evaluate_once(f"coalesce({split_line('line')}, array())")
    lines_df = _read_first_lines(spark, path).selectExpr("file", strip_bom_expr)
    names_df = lines_df.selectExpr("file", f"{names_expr} AS names")
    positions = {
        name: f"int(coalesce(nullif(array_position(names, {literal(header)}), 0), "
        f"array_position(names, {literal(name)})))"
        for name, header in {"row_id": "row_id", **HEADER_NAMES}.items()
    }
    missing = (
        f"if({positions[name]} = 0, {literal(header)}, NULL)"
        for name, header in HEADER_NAMES.items()
    )
    return names_df.selectExpr(
        "file",
        "size(names) AS width",
        f"struct({', '.join(f'{pos} AS {name}' for name, pos in positions.items())}) AS places",
        f"array_compact(array({', '.join(missing)})) AS lacks",
    )
