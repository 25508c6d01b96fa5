"""Tests for the suffix array and line deduplication against brute-force implementations."""

import os
import random

import pytest

from corpus_pipeline import remove_repeated_lines
from holdfast.llm.line_dedup import dedup_lines, drop_repeated_lines
from holdfast.llm.queries import deduplicated_lines
from holdfast.llm.suffix_array import lcp_intervals, build_suffix_array
from holdfast.sources.tables import load, save
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
)


def deduplicate_brute_force(texts, min_lines=1, long_line=100):
    """Scan documents in doc_id order and remove every window of lines that was already seen."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if WORD_PATTERN.search(line)
        ]
        duplicate_positions = set()
        for start, i in enumerate(nonblank_indices):
            for length in {min_lines} | ({1} if len(lines[i]) >= long_line else set()):
                window = tuple(
                    lines[line_index]
                    for line_index in nonblank_indices[start : start + length]
                )
                if len(window) == length:
                    duplicate_positions |= (
                        set(range(start, start + length)) if window in seen else set()
                    )
                    seen.add(window)
        deleted_indices = {nonblank_indices[i] for i in duplicate_positions}
        for i in duplicate_positions:
            deleted_indices |= (
                set(range(nonblank_indices[i], nonblank_indices[i + 1]))
                if i + 1 in duplicate_positions
                else set()
            )
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
    return result


def test_suffix_array_lcps_and_intervals_match_naive_sort(spark):
    rng = random.Random(5)
    sequences = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(40)]
    sequences += [
        [0] * 30,
        [0] * 16,
        [1, 2] * 12,
        sequences[0],
        sequences[1] + sequences[2],
    ]
    sequences_df = spark.createDataFrame(
        list(enumerate(sequences)), "sequence int, symbols array<int>"
    )
    suffix_array_df = build_suffix_array(sequences_df)
    rows = sorted(suffix_array_df.collect())
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert [row["index"] for row in rows] == list(range(sum(map(len, sequences))))
    assert suffixes == sorted(
        sequence[i:] for sequence in sequences for i in range(len(sequence))
    )
    pairs = zip([[], *suffixes], suffixes)
    assert [row.lcp for row in rows] == [
        len(os.path.commonprefix(pair)) for pair in pairs
    ]
    for row in lcp_intervals(suffix_array_df, {1, 5}).collect():
        prefix = sequences[row.sequence][row.offset :][: row.depth]
        if len(prefix) == row.depth:
            assert row.interval == [suffix[: row.depth] for suffix in suffixes].index(
                prefix
            )


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_random_corpus_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    line_pool = ["", " ", "a", "b", "c", "d", "a long line here", "another long line"]
    texts = {
        doc_id: "\n".join(
            rng.choice([*line_pool, str(rng.random())])
            for _ in range(rng.randint(0, 14))
        )
        for doc_id in range(150)
    }
    result_df = dedup_lines(
        documents(spark, list(texts.items())), min_lines, long_line=10
    )
    assert collect_by_id(result_df, "text") == deduplicate_brute_force(
        texts, min_lines, long_line=10
    )


@pytest.mark.parametrize("min_lines, lone", [(1, "w"), (2, "a\nw")])
def test_removes_maximal_runs_and_keeps_first_occurrence(spark, min_lines, lone):
    texts = [(9, "x\na\n\nb\nc\ny"), (3, "a\nb\nc"), (None, "b\nc\nz"), (12, "a\nw")]
    texts += [(doc_id, "a\nb\nc") for doc_id in range(100, 400)]
    rows = {
        row.doc_id: row
        for row in dedup_lines(documents(spark, texts), min_lines).collect()
    }
    assert [rows[doc_id].text for doc_id in (3, 9, None, 12, 399)] == [
        "a\nb\nc",
        "x\ny",
        "z",
        lone,
        "",
    ]
    assert rows[9].removed_runs == [(1, 4)]


def test_query_and_stage_remove_single_short_duplicate_line(spark, out):
    # The licence line is synthetic test data.
    licence = "Free to copy."
    texts = [f"a\n{licence}\nb", f"c\n{licence}\nd\n{licence}", licence]
    docs = save(documents(spark, texts), out, "documents")
    assert collect_by_id(deduplicated_lines(spark, out), "text") == {
        0: texts[0],
        1: "c\nd",
        2: "",
    }
    assert collect_by_id(remove_repeated_lines(spark, docs, out), "text") == {
        0: texts[0],
        1: "c\nd",
    }


def test_edge_case_rows_without_duplicate_lines_are_unchanged(spark):
    rows = drop_repeated_lines(make_edge_case_documents(spark)).collect()
    assert sorted((row[:4] for row in rows), key=repr) == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    assert preserves_extra_columns(rows)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small):
    expected = deduplicate_brute_force(
        collect_by_id(load(spark, small, "documents"), "text")
    )
    assert collect_by_id(deduplicated_lines(spark, small), "text") == expected
