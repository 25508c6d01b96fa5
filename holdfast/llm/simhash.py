"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64

from holdfast.llm.components import find_connected_components
from holdfast.llm.documents import document_key, temp_column_name
from holdfast.llm.hot_keys import join_salted_summary, add_salt, aggregate_salted
from holdfast.llm.per_text import map_text
from holdfast.llm.pigeonring import BITS, find_spanning_edges
from holdfast.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    votes, num_shingles = np.zeros(BITS, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        votes += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * votes > num_shingles).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 2048,
) -> DataFrame:
    """Group documents transitively connected by fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: doc_id, fingerprint (long) and component_id, the smallest
    non-null id in the group (null if there is none). Null texts and texts with no words have
    fingerprint 0 and are matched like any other. `max_bucket` limits the work per task without
    affecting the result. Long texts are not truncated, a tied vote sets the bit to 0, and duplicate
    rows share a group. Extra columns are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    salted = add_salt(fingerprints, "document")
    distinct = aggregate_salted(
        salted, "fingerprint", F.min("document.id").alias("smallest")
    )
    nodes = add_salt(
        materialize(_with_roots(distinct, max_distance, max_bucket)), "fingerprint"
    )
    nodes = nodes.withColumnRenamed("salts", "document_salts")
    min_ids = aggregate_salted(nodes, "root", F.min("smallest").alias("component_id"))
    groups = join_salted_summary(nodes, min_ids, "root").withColumnRenamed(
        "document_salts", "salts"
    )
    return join_salted_summary(salted, groups, "fingerprint").select(
        col("document.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 2048,
) -> DataFrame:
    """Deduplicate to exactly one row per `group_near_duplicates` group, preserving all columns.

    Keeps the smallest id, with nulls last. Ties are broken by row hash, and exact duplicates
    collapse to one row.
    """
    min_doc = F.min("document").alias("document")
    distinct = (
        _compute_fingerprints(docs, shingle_words).groupBy("fingerprint").agg(min_doc)
    )
    canonical = (
        _with_roots(distinct, max_distance, max_bucket).groupBy("root").agg(min_doc)
    )
    key, rank = temp_column_name(), temp_column_name()
    keyed = docs.withColumns(
        {key: document_key(), rank: xxhash64(struct("*").cast("string"))}
    )
    ranked = keyed.withColumn(
        rank, row_number().over(Window.partitionBy(key).orderBy(rank))
    )
    canonical_keys = canonical.select(col("document").alias(key)).hint("shuffle_hash")
    return (
        ranked.filter(col(rank) == 1)
        .join(canonical_keys, key, "left_semi")
        .drop(key, rank)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash = map_text(
        "text", lambda: partial(fingerprint, shingle_words=shingle_words), "long"
    )
    return materialize(
        docs.select(document_key().alias("document"), simhash.alias("fingerprint"))
    )


def _with_roots(distinct: DataFrame, max_distance: int, max_bucket: int) -> DataFrame:
    """Add the `root` fingerprint of each row's connected component. Fingerprints must be unique."""
    distinct = materialize(distinct)
    roots = find_connected_components(
        find_spanning_edges(distinct, max_distance, max_bucket)
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))
