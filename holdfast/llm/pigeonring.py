"""An exact Hamming self-join of 64-bit fingerprints by pigeonring filtering (Qin and Xiao, 2018).

The bits are split into m segments that form a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments contains at most
l * d / m differing bits. Short chains have a threshold of zero and serve as the join key; longer
chains prune the candidate pairs in each bucket before the full distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, lit

from holdfast.llm.hot_keys import join_salted_summary, add_salt, aggregate_salted
from holdfast.sources.scratch import materialize

BITS = 64


def build_chains(
    fixed_mask: int, start: int, max_distance: int
) -> list[tuple[np.int64, int]]:
    """Return (mask, threshold) pairs for chains of increasing length from segment `start`.

    The ring covers the bits outside `fixed_mask`. The first chain is the longest that must match
    exactly; the last is the whole ring.
    """
    num_segments = _segment_count(max_distance)
    bits = np.int64(1) << np.arange(BITS)
    ring = [
        segment.sum()
        for segment in np.array_split(bits[bits & fixed_mask == 0], num_segments)
    ]
    masks = accumulate(ring[start:] + ring[:start], np.bitwise_or)
    mask_by_threshold = {
        length * max_distance // num_segments: mask
        for length, mask in enumerate(masks, 1)
    }
    return [(mask, threshold) for threshold, mask in mask_by_threshold.items()]


def _segment_count(max_distance: int) -> int:
    """Return the smallest ring size that guarantees two consecutive segments match exactly."""
    return 2 * max_distance + 1


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return (a, b) edges that span the connected components of distinct fingerprints.

    The components are the same as those formed by all pairs within `max_distance`. No task receives
    a bucket of more than `max_bucket` fingerprints. Members of an oversized bucket share its key
    bits, so they are re-bucketed using a ring over the remaining bits without losing any pairs.
    """
    if max_distance < 0 or max_bucket < 2 ** _segment_count(max_distance):
        raise ValueError(
            "max_distance must be from 0, and max_bucket from 2 * 4 ** max_distance"
        )
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("fixed"))
    edges = []
    while not edges or not pending.isEmpty():
        entries = materialize(_build_candidate_buckets(pending, max_distance))
        buckets = (
            entries.filter(col("members") <= max_bucket)
            .groupBy("bucket")
            .agg(collect_list("fingerprint").alias("members"))
            .select("bucket.fixed", "bucket.start", "members")
        )
        edges.append(
            buckets.mapInArrow(partial(_link_buckets, max_distance), "a long, b long")
        )
        oversized = entries.filter(col("members") > max_bucket)
        pending = oversized.selectExpr(
            "fingerprint", "bucket.fixed | mask AS fixed"
        ).distinct()
    return reduce(DataFrame.union, edges)


def _build_candidate_buckets(pending: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one bucket per start segment and drop singleton buckets."""
    schema = "fingerprint long, fixed long, start int, mask long"
    bucket_expr = "struct(fingerprint & (fixed | mask) AS key, fixed, start) AS bucket"
    keyed = pending.mapInArrow(partial(_key_masks, max_distance), schema)
    entries = keyed.selectExpr("fingerprint", "mask", bucket_expr)
    salted = add_salt(entries, "fingerprint")
    bucket_sizes = aggregate_salted(salted, "bucket", count("*").alias("members"))
    return join_salted_summary(salted, bucket_sizes.filter("members > 1"), "bucket")


def _key_masks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fixed_masks, mask_indices = np.unique(
            batch["fixed"].to_numpy(), return_inverse=True
        )
        for start in range(_segment_count(max_distance)):
            masks = np.array(
                [
                    build_chains(fixed, start, max_distance)[0][0]
                    for fixed in fixed_masks
                ],
                np.int64,
            )
            with_start = batch.append_column(
                "start", pa.array(np.full(len(batch), start, np.int32))
            )
            yield with_start.append_column("mask", pa.array(masks[mask_indices]))


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce the matching pairs in each batch of buckets to at most one edge per fingerprint."""
    for batch in batches:
        nodes = np.unique(batch["members"].flatten().to_numpy())
        roots = np.arange(len(nodes))
        fixed_masks = batch["fixed"].to_numpy()
        starts = batch["start"].to_numpy()
        for fixed, start in set(zip(fixed_masks.tolist(), starts.tolist())):
            buckets = batch["members"].filter(
                (fixed_masks == fixed) & (starts == start)
            )
            for left, right in _find_close_pairs(
                buckets, build_chains(fixed, start, max_distance)
            ):
                roots = _merged(
                    roots, nodes.searchsorted(left), nodes.searchsorted(right)
                )
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_child], "b": nodes[roots[is_child]]})


def _find_close_pairs(
    buckets: pa.ListArray, chains: list
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair bucket members at offsets 1, 2, ... and yield the pairs that pass every chain filter."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(sizes.cumsum(), sizes)
    positions = np.arange(len(members))
    for offset in range(1, sizes.max()):
        positions = positions[positions + offset < bucket_ends[positions]]
        left = members[positions]
        right = members[positions + offset]
        for mask, threshold in chains[1:]:
            within_threshold = (
                np.bitwise_count(((left ^ right) & mask).view(np.uint64)) <= threshold
            )
            left = left[within_threshold]
            right = right[within_threshold]
        yield left, right


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). `roots` maps each node to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
