"""Detect benchmark items in documents, including variants with changed numbers, names or units."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from holdfast.llm.documents import document_key, temp_column_name, join_findings
from holdfast.llm.expressions import surplus
from holdfast.llm.hot_keys import fits_broadcast, broadcast_or_salted_join
from holdfast.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    Tokeniser,
    Tokens,
    window_hashes,
)
from holdfast.models.batches import to_list_array
from holdfast.sources.scratch import materialize

# Each masking lists the token kinds to replace with template slots. Items are also indexed with
# names left as words, so that they match lowercased documents.
_DOCUMENT_MASKINGS = ((), (NUMBER, NAME, UNIT))
_ITEM_MASKINGS = (*_DOCUMENT_MASKINGS, (NUMBER, UNIT))
_CHARS_PER_CHUNK = 2**17
_FILTER_BITS_PER_WINDOW = 2**11
_MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document. All lengths are in tokens.

    Matching windows of `window` tokens must cover `min_tokens` of the item in one alignment, or a
    `min_coverage` fraction across all alignments. Items shorter than a window must match in full,
    and items shorter than `min_item_tokens` are skipped because such phrases are too common.
    Slots alone would match any list of numbers or names, so changed slots count only if the
    alignment has at least `min_fixed_words` words or unchanged names, at any position.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8
    min_item_tokens: int = 5
    min_fixed_words: int = 3


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `leaks` column listing the (item_id, text) benchmark items found in each full text.

    Each leak has the `item_id`, the number of matched `tokens`, their `coverage` of the item and a
    `reparameterised` flag. Windows are joined on their template hash, with a multi-word name or
    number as a single slot. Substitutions must be consistent across an alignment: each item value
    has one replacement, and distinct names stay distinct. If an alignment is inconsistent or has
    too few fixed words, only its verbatim windows count.

    Null and empty texts have no leaks, null and empty items match nothing, and duplicate items
    count once. The benchmark can be any size: only a filter of at most 32 MB is always broadcast.
    Duplicate rows get the same leaks, and a null id is treated as a regular value. Empty input
    produces empty output. Extra columns pass through, but an existing `leaks` is overwritten.
    """
    docs_with_leaks = join_findings(
        docs, _find_document_leaks(docs, benchmark, matching), "leaks"
    )
    return docs_with_leaks.withColumn("leaks", coalesce("leaks", array()))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    leaks_col = temp_column_name()
    docs_with_leaks = join_findings(
        docs, _find_document_leaks(docs, benchmark, matching), leaks_col
    )
    return docs_with_leaks.filter(isnull(leaks_col)).drop(leaks_col)


def _find_document_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return leaks per contaminated document; broadcast small results to avoid shuffling texts."""
    spark, tokeniser = docs.sparkSession, Tokeniser()
    items = benchmark.selectExpr(
        "struct(item_id, xxhash64(text) AS digest) AS owner", "text"
    )
    item_windows = _extract_windows(
        items.distinct(), partial(_item_windows, matching), tokeniser
    )
    item_windows = materialize(item_windows.distinct())
    lengths = [
        size for (size,) in item_windows.select(F.size("values")).distinct().collect()
    ]
    hash_filter = spark.sparkContext.broadcast(_build_hash_filter(item_windows))
    texts = docs.select(document_key().alias("owner"), "text")
    candidates = materialize(
        _extract_windows(
            texts, partial(_candidate_windows, hash_filter, lengths), tokeniser
        )
    )
    hits = broadcast_or_salted_join(
        candidates.selectExpr("owner AS document", "hash", "place", "values"),
        item_windows.selectExpr("hash", "struct(* EXCEPT (hash)) AS source"),
        "hash",
        spread_by="document",
    )
    findings = materialize(_aggregate_leaks(_align_hits(hits, matching), matching))
    return findings.hint("broadcast" if fits_broadcast(findings) else "shuffle_hash")


def _extract_windows(
    texts: DataFrame, select_windows: partial, tokeniser: Tokeniser
) -> DataFrame:
    """Extract token windows from (owner, text) rows.

    `select_windows` yields the windows as (tokens, length, starts, hashes) tuples.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window_batches = []
            for owners, tokens in _tokenise_in_chunks(batch, tokeniser):
                window_batches += [
                    _build_window_batch(owners, *windows)
                    for windows in select_windows(tokens)
                ]
            yield from (
                pa.Table.from_batches(window_batches).combine_chunks().to_batches()
                if window_batches
                else ()
            )

    owner_type = texts.schema["owner"].dataType.simpleString()
    window_schema = (
        "hash long, place int, tokens int, values array<long>, kinds array<byte>"
    )
    utf8_texts = texts.withColumn("text", make_valid_utf8("text"))
    return utf8_texts.mapInArrow(
        process_batches, f"owner {owner_type}, {window_schema}"
    )


def _tokenise_in_chunks(
    batch: pa.RecordBatch, tokeniser: Tokeniser
) -> Iterator[tuple[pa.Array, Tokens]]:
    """Tokenise a batch in chunks to keep the intermediate arrays small."""
    texts, num_chars = [], 0
    for row_number, text in enumerate(batch["text"], 1):
        texts.append(text.as_py() or "")
        num_chars += len(texts[-1])
        if num_chars >= _CHARS_PER_CHUNK or row_number == len(batch):
            yield batch["owner"][row_number - len(texts) : row_number], tokeniser(texts)
            texts, num_chars = [], 0


def _build_window_batch(
    owners: pa.Array,
    tokens: Tokens,
    length: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    within_text = tokens.text[starts] == tokens.text[starts + length - 1]
    starts, text_indices = starts[within_text], tokens.text[starts[within_text]]
    text_starts, text_ends = tokens.text.searchsorted([text_indices, text_indices + 1])
    spans = starts[:, None] + np.arange(length)
    return pa.record_batch(
        {
            "owner": owners.take(text_indices),
            "hash": hashes[within_text].view(np.int64),
            "place": (starts - text_starts).astype(np.int32),
            "tokens": (text_ends - text_starts).astype(np.int32),
            "values": to_list_array(tokens.value[spans].view(np.int64)),
            "kinds": to_list_array(tokens.kind[spans].view(np.int8)),
        }
    )


def _item_windows(matching: MatchConfig, plain: Tokens) -> Iterator[tuple]:
    """Yield all benchmark item windows for each masking, regardless of how many slots they have."""
    for masked_kinds in _ITEM_MASKINGS:
        tokens = plain.merged(*masked_kinds)
        window_lengths = np.minimum(
            np.bincount(tokens.text)[tokens.text], matching.window
        )
        for length in range(
            min(matching.min_item_tokens, matching.window), matching.window + 1
        ):
            hashes = window_hashes(tokens.template(*masked_kinds), length)
            starts = np.flatnonzero(window_lengths[: len(hashes)] == length)
            yield tokens, length, starts, hashes[starts]


def _candidate_windows(
    known: Broadcast, lengths: list[int], plain: Tokens
) -> Iterator[tuple]:
    """Yield the document windows that pass the hash filter, which has no false negatives."""
    bitmap = known.value
    unused_bits = 65 - (8 * len(bitmap)).bit_length()
    for masked_kinds in _DOCUMENT_MASKINGS:
        tokens = plain.merged(*masked_kinds)
        template = tokens.template(*masked_kinds)
        for length in lengths:
            hashes = window_hashes(template, length)
            bit_indices = (hashes >> unused_bits).view(np.int64)
            starts = np.flatnonzero(bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1)
            yield tokens, length, starts, hashes[starts]


def _build_hash_filter(windows: DataFrame) -> np.ndarray:
    """Build a bitmap of window hash prefixes. Saturation only sends more candidates to the join."""
    num_bits = min(
        _FILTER_BITS_PER_WINDOW << windows.count().bit_length(), _MAX_FILTER_BITS
    )
    bit_indices = windows.select(
        shiftrightunsigned("hash", 65 - num_bits.bit_length()).alias("bit")
    )
    bitmask = expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    bitmap_words = (
        bit_indices.groupBy(shiftright("bit", 6).alias("word")).agg(bitmask).toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _align_hits(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """Group hits by document, item and offset, and compute the `covered` item positions.

    An alignment's size is bounded by the item's token count, even for long or repetitive documents.
    """
    token_pairs = hits.selectExpr(
        "document",
        "source.owner AS item",
        "source.tokens AS item_tokens",
        "place - source.place AS shift",
        "values = source.values AS verbatim",
        "inline(arrays_zip(sequence(source.place, source.place + size(values) - 1), "
        "source.kinds, source.values, values)) AS (place, kind, original, found)",
    )
    is_changed = col("original") != col("found")
    binding = when(col("kind") != WORD, struct("kind", "original", "found"))
    fixed_position = when(col("kind").isin(WORD, NAME) & ~is_changed, col("place"))
    alignments = token_pairs.groupBy("document", "item", "item_tokens", "shift").agg(
        collect_set("place").alias("places"),
        collect_set(when(col("verbatim"), col("place"))).alias("verbatim_places"),
        collect_set(binding).alias("bindings"),
        F.size(collect_set(fixed_position)).alias("fixed_words"),
        bool_or(is_changed).alias("changed"),
    )
    is_consistent = _binding_consistency(col("bindings")) >= matching.min_consistency
    is_accepted = is_consistent & (col("fixed_words") >= matching.min_fixed_words)
    covered = when(is_accepted, col("places")).otherwise(col("verbatim_places"))
    return alignments.withColumns(
        {"covered": covered, "changed": is_accepted & col("changed")}
    )


def _binding_consistency(bindings: Column) -> Column:
    """Return 1 minus the conflict rate of the distinct (original, found) pairs; 1 if empty."""
    name_bindings = F.filter(bindings, lambda binding: binding["kind"] == NAME)
    conflicts = surplus(bindings["original"]) + surplus(name_bindings["found"])
    return 1 - conflicts / greatest(F.size(bindings), lit(1))


def _aggregate_leaks(alignments: DataFrame, matching: MatchConfig) -> DataFrame:
    """Collect leaks per document. If an item's maskings differ in length, use the best coverage."""
    positions = alignments.withColumns(
        {"aligned": F.size("covered"), "place": explode("covered")}
    )
    item_matches = positions.groupBy("document", "item", "item_tokens").agg(
        F.max("aligned").alias("aligned"),
        F.size(collect_set("place")).alias("tokens"),
        F.size(collect_set(when(~col("changed"), col("place")))).alias("unchanged"),
    )
    coverage = col("tokens") / col("item_tokens")
    reparameterised = (col("unchanged") < col("tokens")).alias("reparameterised")
    leak = struct("item.item_id", "tokens", coverage.alias("coverage"), reparameterised)
    return (
        item_matches.filter(
            (col("aligned") >= matching.min_tokens)
            | (coverage >= matching.min_coverage)
        )
        .groupBy("document", "item")
        .agg(max_by(leak, struct(coverage, "item_tokens")).alias("leak"))
        .groupBy("document")
        .agg(sort_array(collect_list("leak")).alias("finding"))
    )
