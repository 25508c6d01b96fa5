"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from holdfast.llm.documents import document_key, temp_column_name, join_findings
from holdfast.llm.expressions import WORD_PATTERN, indices, let
from holdfast.llm.suffix_array import lcp_intervals, build_suffix_array
from holdfast.sources.scratch import materialize


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 1,
    long_line: int = 100,
    report_as: str = "removed_runs",
) -> DataFrame:
    """Remove every run of `min_lines` or more lines that also starts earlier in the corpus.

    By default this removes every duplicate line, regardless of length. With a larger `min_lines`, a
    single line of at least `long_line` characters still counts as a run. Lines are split on \\n and
    must match exactly. Blank lines are ignored when matching and removed only inside a removed run.
    The corpus is ordered by id (nulls last), then by line; a line's first occurrence is always kept.

    Returns every row with its `text` deduplicated and the maximal removed runs in the `report_as`
    column, as zero-based (first, last) line numbers. Null and empty texts are unchanged. Rows with
    the same id and text count as one document: they get the same result and are not deduplicated
    against each other. Ties on id are broken by text hash, and long texts are not truncated. Empty
    input gives empty output. An existing `report_as` column is overwritten; others pass through.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    segments = materialize(
        _find_candidate_segments(materialize(_line_ids(docs, long_line)))
    )
    runs = _find_duplicate_runs(segments, min_lines)
    runs_by_doc = runs.groupBy("document").agg(
        sort_array(collect_list("run")).alias("finding")
    )
    # Spark can split a partition skewed by duplicate rows only if both join sides are shuffled.
    runs_by_doc = materialize(runs_by_doc)
    removed = col(report_as)
    deduplicated_text = when(removed.isNull(), col("text")).otherwise(
        _remove_runs(col("text"), removed)
    )
    return join_findings(docs, runs_by_doc.hint("shuffle_hash"), report_as).withColumns(
        {"text": deduplicated_text, report_as: coalesce(removed, array())}
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, long_line: int = 100
) -> DataFrame:
    """Apply `dedup_lines`, dropping the report column and documents that lose all their words."""
    report_col = temp_column_name()
    deduplicated = dedup_lines(docs, min_lines, long_line, report_as=report_col)
    return deduplicated.filter(
        (size(report_col) == 0) | col("text").rlike(WORD_PATTERN)
    ).drop(report_col)


def _line_ids(docs: DataFrame, long_line: int) -> DataFrame:
    """Encode each document's non-blank lines as (line number, 128-bit hash, long-line flag)."""

    def encode_line(line: Column, line_number: Column) -> Column:
        fields = struct(
            line_number.alias("number"),
            unhex(md5(line)).alias("id"),
            (length(line) >= long_line).alias("long"),
        )
        return when(line.rlike(WORD_PATTERN), fields)

    lines = array_compact(transform(split("text", "\n"), encode_line))
    docs_with_text = docs.filter(col("text").isNotNull())
    return docs_with_text.select(
        document_key().alias("document"), lines.alias("lines")
    ).distinct()


def _find_candidate_segments(documents: DataFrame) -> DataFrame:
    """Split documents at lines that are unique in the corpus, which no duplicate run can contain.

    Only unique lines are joined back to their documents, so frequent lines do not become hot keys.
    """
    line_positions = documents.select(
        "document.*", posexplode("lines.id").alias("at", "line")
    )
    key_fields = documents.schema["document"].dataType.names
    position_aggs = [F.max(name).alias(name) for name in (*key_fields, "at")]
    split_points = (
        line_positions.groupBy("line")
        .agg(count("*").alias("occurrences"), *position_aggs)
        .filter("occurrences = 1")
        .groupBy(struct(*key_fields).alias("document"))
        .agg(sort_array(collect_list("at")).alias("cuts"))
    )
    unique_offsets = coalesce("cuts", array())
    segments = _exclude_ranges(col("lines"), unique_offsets, unique_offsets)
    return (
        documents.join(split_points, "document", "left")
        .select(
            "document",
            inline(F.filter(segments, lambda segment: size(segment["lines"]) > 0)),
        )
        .select(struct("document", "start").alias("sequence"), "lines")
    )


def _find_duplicate_runs(segments: DataFrame, min_lines: int) -> DataFrame:
    """Return the maximal duplicate runs as (document, run) rows.

    Suffixes in an LCP interval start with the same lines: the earliest is the original and the rest
    are duplicates. Identical segments are added to the suffix array once, at their first position.
    """
    distinct_segments = segments.groupBy(col("lines.id").alias("symbols")).agg(
        F.min("sequence").alias("sequence")
    )
    originals = (
        lcp_intervals(build_suffix_array(distinct_segments), {1, min_lines})
        .groupBy("depth", "interval")
        .agg(F.min(struct("sequence", "offset")).alias("earliest"))
        .groupBy(col("earliest.sequence").alias("sequence"))
        .agg(collect_list(struct("depth", "earliest.offset")).alias("originals"))
    )
    lines = col("lines")

    def find_duplicate_offsets(depth: int) -> Column:
        original_offsets = F.filter(
            "originals", lambda original: original["depth"] == depth
        )["offset"]
        return array_except(
            indices(size(lines) - depth + 1), coalesce(original_offsets, array())
        )

    windows = transform(
        find_duplicate_offsets(min_lines), lambda i: sequence(i, i + min_lines - 1)
    )
    long_lines = F.filter(find_duplicate_offsets(1), lambda i: lines[i]["long"])
    offsets_to_remove = sort_array(array_union(flatten(windows), long_lines))
    runs = let(offsets_to_remove, lambda offsets: _maximal_runs(offsets, lines))
    return segments.join(originals, "sequence", "left").select(
        "sequence.document", explode(runs).alias("run")
    )


def _maximal_runs(offsets: Column, lines: Column) -> Column:
    """Merge sorted offsets into `lines` to form consecutive runs, as (first, last) line numbers."""
    starts = F.filter(
        offsets, lambda offset, i: ~get(offsets, i - 1).eqNullSafe(offset - 1)
    )
    ends = F.filter(
        offsets, lambda offset, i: ~get(offsets, i + 1).eqNullSafe(offset + 1)
    )

    def build_run(start: Column, end: Column) -> Column:
        return struct(
            lines[start]["number"].alias("first"), lines[end]["number"].alias("last")
        )

    return zip_with(starts, ends, build_run)


def _exclude_ranges(lines: Column, starts: Column, ends: Column) -> Column:
    """Return the (start, lines) segments outside the given sorted, disjoint, inclusive ranges."""

    def build_segment(prev_end: Column, next_start: Column) -> Column:
        segment_lines = F.slice(lines, prev_end + 2, next_start - prev_end - 1)
        return struct((prev_end + 1).alias("start"), segment_lines.alias("lines"))

    return zip_with(
        array_prepend(ends, -1), array_append(starts, size(lines)), build_segment
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    segments = let(
        split(text, "\n"),
        lambda lines: _exclude_ranges(lines, runs["first"], runs["last"]),
    )
    return array_join(flatten(segments["lines"]), "\n")
