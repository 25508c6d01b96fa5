"""Test loading folders of CSV exports: edge-case files and the number of rows scanned."""

import gzip
from pathlib import Path
from urllib.parse import unquote

import pytest

from holdfast.plans.ingest import load_exports
from holdfast.sources import exports
from tests.counters import work_done
from tests.samples import make_export_line, read_rows

HEADER = ",".join(exports.HEADER_NAMES.values())
# Synthetic exports that are deliberately unusual or malformed.
EDGE_CASE_FILES = {
    "a 100%.csv": [
        f"row_id,{HEADER}",
        *2 * [f"7,{make_export_line('a')}"],
        f",{make_export_line('')}",
        "x",
    ],
    "b.csv.gz": [f"\N{BYTE ORDER MARK}{HEADER}", make_export_line("b")],
    "c.csv": [f"row_id,{HEADER}\r20,{make_export_line('c')}\r"],
    "d no header.csv": [f"99,{make_export_line('d')}"],
    "e.csv": ["", HEADER, make_export_line("e")],
    "empty.csv": [],
    "header.csv": [HEADER],
    "mark.csv": ["\N{BYTE ORDER MARK}"],
}


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        content = "\n".join(lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


def test_scans_valid_files_at_most_twice_and_skips_rejected_files(spark, tmp_path, out):
    lines = [f"{row_id},{make_export_line('a')}" for row_id in range(1000)]
    files = {"good.csv": [f"row_id,{HEADER}", *lines], "no header.csv": lines}
    with work_done(spark) as counters:
        loaded = load_exports(
            spark, write_files(tmp_path / "inbox", files), out, multiline=True
        )
    assert loaded.report == {"loaded_rows": 1000, "refused_files": 1}
    assert counters.read_rows <= 2 * len(lines) + len(files)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("exceeded", [None, "MAX_LISTED_FILES", "HEADER_BYTES"])
def test_edge_case_files_load_identically_across_header_detection_methods(
    spark, tmp_path, out, monkeypatch, multiline, exceeded
):
    if exceeded:
        monkeypatch.setattr(exports, exceeded, 1)
    loaded = load_exports(
        spark, write_files(tmp_path / "inbox", EDGE_CASE_FILES), out, multiline
    )
    actual = sorted(loaded.table.select("row_id", "customer_id").collect())
    assert actual == [(7, "a"), (7, "a"), (20, "c"), (23, None), (24, None), (25, "b")]
    rejected = {
        Path(unquote(row["file"])).name for row in read_rows(out, "refused_files")
    }
    assert rejected == {"d no header.csv", "e.csv"}
    assert loaded.report == {"loaded_rows": 6, "refused_files": 2}


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("files", [{}, {"bare.csv": [make_export_line("a")]}])
def test_folder_without_valid_files_loads_no_rows(
    spark, tmp_path, out, files, multiline
):
    loaded = load_exports(spark, write_files(tmp_path / "inbox", files), out, multiline)
    assert loaded.table.isEmpty()
    assert loaded.report == {"loaded_rows": 0, "refused_files": len(files)}
