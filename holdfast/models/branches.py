"""Distributed random forest training, based on PLANET (Panda et al., 2009).

Computing a histogram for every node in every task makes deep forests slow, because the lower levels
have millions of small nodes. Here only nodes with more than `branch_rows` examples are split using
histograms aggregated by Spark. The examples are then grouped by tree and node, and each group
builds its subtree locally to the full depth.

Examples are stored as `cells`, one row of bytes per example: the bin index of each slot, the label,
and a tree's bootstrap count. The root is node 1, and node n has children 2n and 2n + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from holdfast.functions.values import is_finite
from holdfast.models.batches import sum_batches
from holdfast.models.examples import Examples, dense_inputs
from holdfast.operators.grouping import aggregate
from holdfast.schema import LABEL
from holdfast.session import get_shuffle_partitions
from holdfast.settings import ForestSettings
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_local_df

# Matches Spark ML's default number of bins per feature.
BINS = 32
CELLS_PER_BLOCK = 2_500_000
# Examples are shuffled with one byte per slot, which is too expensive for very wide encodings.
MAX_SLOTS = 400
# Subtree nodes with at least this many examples are processed one by one; smaller ones are pooled.
LONE_NODE_ROWS = 1500

_PACKED = "size bigint, cells binary"
_NODES = "tree_no int, id bigint, slot bigint, threshold double, churn_share double"

# Maps each split node of a tree to its split slot and the last bin assigned to the left child.
_Splits = dict[int, tuple[int, int]]


def grow_forest(examples: Examples, settings: ForestSettings, seed: int) -> DataFrame:
    """Train a random forest and return its nodes as tree_no, id, slot, threshold and churn_share.

    Values less than or equal to the threshold go to the left child; leaves have slot -1. The result
    is independent of the cluster and the input partitioning.
    """
    spark = examples.rows.sparkSession
    edges, blocks_df = bin_examples(examples)
    builder = _TreeBuilder(settings, seed, edges)
    blocks_df = _with_bootstrap_counts(blocks_df, builder)
    splits, large_nodes = _split_large_nodes(blocks_df, builder)
    large_node_keys = {(node["tree_no"], node["id"]) for node in large_nodes}

    def partition_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_no, node, cells in builder.parts(batch, splits):
                if (tree_no, node) not in large_node_keys:
                    part = {"tree_no": tree_no, "id": node, **_pack_cells(cells)}
                    yield pa.RecordBatch.from_pylist([part])

    parts_df = blocks_df.mapInArrow(
        partition_by_node, f"tree_no bigint, id bigint, {_PACKED}"
    )
    num_partitions = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    groups = parts_df.repartition(num_partitions, "tree_no", "id").groupBy(
        "tree_no", "id"
    )
    subtrees_df = groups.applyInArrow(lambda group: builder.branch(group), _NODES)
    return subtrees_df.union(create_local_df(spark, large_nodes, _NODES))


def bin_examples(examples: Examples) -> tuple[np.ndarray, DataFrame]:
    """Return the bin edges of each slot and the binned examples packed into blocks."""
    edges = _bin_edges(examples)
    return edges, _build_binned_blocks(examples, edges)


def unpack_block_columns(part: dict | Row, slots: int) -> np.ndarray:
    """Unpack cells into one row of bin indices per slot, then the labels and bootstrap counts."""
    return _decompress(part["cells"], part["size"] * (slots + 2)).reshape(slots + 2, -1)


def _bin_edges(examples: Examples) -> np.ndarray:
    """Compute bin edges: quantiles for numeric slots, equal widths for interpolated categories.

    Numeric values are bucketed in 0.2% steps, which gives a bounded number of exact counts.
    """
    numeric_df = examples.rows.selectExpr("posexplode(numbers) AS (slot, number)")
    buckets_df = aggregate(
        numeric_df.where(is_finite("number")),
        ["slot", "rint(512 * asinh(number)) AS step"],
        *("count(*) AS examples", "min(number) AS low", "max(number) AS high"),
    )
    quantiles = np.arange(1, BINS) / BINS
    edges = np.tile(quantiles, (len(examples.encoding.slots), 1))
    for slot, buckets in (
        buckets_df.toArrow().sort_by("step").to_pandas().groupby("slot")
    ):
        midpoints = buckets.high.to_numpy()[:-1] / 2 + buckets.low.to_numpy()[1:] / 2
        if len(midpoints) >= BINS:
            cum_counts = buckets.examples.cumsum().to_numpy()
            midpoints = midpoints[
                np.unique(cum_counts[:-2].searchsorted(quantiles * cum_counts[-1]))
            ]
        edges[slot] = np.pad(
            midpoints, (0, len(quantiles) - len(midpoints)), constant_values=np.inf
        )
    return edges


def _build_binned_blocks(examples: Examples, edges: np.ndarray) -> DataFrame:
    """Pack binned examples into blocks by key, sorted for repeatable sampling and compression."""

    def bin_and_pack(rows: pa.Table) -> pa.Table:
        bins = map(np.searchsorted, edges, dense_inputs(rows, len(edges)).T)
        columns = np.array(
            [*bins, rows[LABEL].to_numpy(), np.ones(len(rows))], np.uint8
        )
        cells = columns.T[np.lexsort(columns)]
        return pa.Table.from_pylist(
            [{"block": rows["block"][0].as_py(), **_pack_cells(cells)}]
        )

    num_blocks = math.ceil(examples.size * len(edges) / CELLS_PER_BLOCK)
    num_partitions = min(
        num_blocks, examples.rows.sparkSession.sparkContext.defaultParallelism
    )
    keyed_df = examples.rows.selectExpr("*", f"int(pmod(key, {num_blocks})) AS block")
    groups = keyed_df.repartitionById(num_partitions, "block").groupBy("block")
    return materialize(groups.applyInArrow(bin_and_pack, f"block bigint, {_PACKED}"))


def _with_bootstrap_counts(blocks_df: DataFrame, builder: _TreeBuilder) -> DataFrame:
    """Precompute each tree's bootstrap counts as `draws`; sampling costs more than a data pass."""

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_numbers = range(1, builder.settings.trees + 1)
        for batch in batches:
            for block in batch.to_pylist():
                draws = [
                    _compress(builder.draws(block, tree_no)) for tree_no in tree_numbers
                ]
                yield pa.RecordBatch.from_pylist([{**block, "draws": draws}])

    return materialize(
        blocks_df.mapInArrow(
            add_counts, f"block bigint, {_PACKED}, draws array<binary>"
        )
    )


def _split_large_nodes(
    blocks_df: DataFrame, builder: _TreeBuilder
) -> tuple[dict[int, _Splits], list[dict]]:
    """Split nodes too large for a task, one pass per level. Return splits by tree and node rows."""
    splits = {tree_no: {} for tree_no in range(1, builder.settings.trees + 1)}
    level, nodes = [(tree_no, 1) for tree_no in splits], []
    while level:
        candidate_slots = np.vstack(
            [builder.slots_to_try(tree_no, [node]) for tree_no, node in level]
        )
        counts = _count_level(blocks_df, builder, splits, level, candidate_slots)
        best_splits, level = (
            zip(level, *builder.best_splits(counts, candidate_slots)),
            [],
        )
        for (tree_no, node), slot, split_bin, churn_rate, child_sizes in best_splits:
            slot = int(slot) if builder.may_split(node) else -1
            split = {"slot": slot, "threshold": float(builder.edges[slot, split_bin])}
            nodes.append(
                {"tree_no": tree_no, "id": node, **split, "churn_share": churn_rate}
            )
            if slot >= 0:
                splits[tree_no][node] = slot, int(split_bin)
                large_sides = np.flatnonzero(child_sizes > builder.settings.branch_rows)
                level += [(tree_no, 2 * node + int(side)) for side in large_sides]
    return splits, nodes


def _count_level(
    blocks_df: DataFrame,
    builder: _TreeBuilder,
    splits: dict[int, _Splits],
    level: list,
    candidate_slots: np.ndarray,
) -> np.ndarray:
    """Aggregate the `_class_counts` histograms of the given (tree_no, node) pairs across blocks."""
    node_index = {node_key: i for i, node_key in enumerate(level)}
    active_splits = {tree_no: splits[tree_no] for tree_no, _ in level}

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((*candidate_slots.shape, BINS, 2))
        for tree_no, node, columns, node_mask in builder.walks(batch, active_splits):
            if (i := node_index.get((tree_no, node))) is not None:
                counts[i] += _node_counts(
                    columns, candidate_slots[i], np.flatnonzero(node_mask)
                )
        return counts

    return sum_batches(blocks_df, compute_histograms).reshape(
        *candidate_slots.shape, BINS, 2
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Sampling and split selection shared by distributed splitting and local subtree training."""

    settings: ForestSettings
    seed: int
    edges: np.ndarray

    def may_split(self, node: int) -> bool:
        """Return whether the node's depth is less than the maximum depth."""
        return node < 2**self.settings.max_depth

    def slots_to_try(self, tree_no: int, nodes: list[int] | np.ndarray) -> np.ndarray:
        """Sample ceil(sqrt(number of slots)) candidate slots for each node."""
        rng = np.random.default_rng([self.seed % 2**64, tree_no, nodes[0], 1])
        shuffled_slots = rng.random((len(nodes), len(self.edges))).argsort(axis=1)
        return shuffled_slots[:, : math.ceil(math.sqrt(len(self.edges)))]

    def draws(self, block: dict, tree_no: int) -> np.ndarray:
        """Return each example's bootstrap count for a tree, reusing precomputed counts if any."""
        if "draws" in block:
            return _decompress(block["draws"][tree_no - 1], block["size"])
        rng = np.random.default_rng([self.seed % 2**64, tree_no, block["block"], 2])
        return rng.poisson(size=block["size"]).astype(np.uint8)

    def walks(
        self, blocks: pa.RecordBatch, splits: dict[int, _Splits]
    ) -> Iterator[tuple]:
        """Yield (tree_no, node, columns, row mask) for each block, tree and terminal node."""
        for block in blocks.to_pylist():
            columns = unpack_block_columns(block, len(self.edges)).copy()
            for tree_no, tree_splits in splits.items():
                columns[-1] = self.draws(block, tree_no)
                stack = [(1, columns[-1] > 0)]
                while stack:
                    node, node_mask = stack.pop()
                    if node in tree_splits:
                        slot, split_bin = tree_splits[node]
                        right_mask = node_mask & (columns[slot] > split_bin)
                        stack += [
                            (2 * node, node_mask ^ right_mask),
                            (2 * node + 1, right_mask),
                        ]
                    elif node_mask.any():
                        yield tree_no, node, columns, node_mask

    def parts(
        self, blocks: pa.RecordBatch, splits: dict[int, _Splits]
    ) -> Iterator[tuple]:
        """Partition each tree's bootstrap sample by node, yielding (tree_no, node, cells)."""
        cached_columns = None
        for tree_no, node, columns, node_mask in self.walks(blocks, splits):
            if columns is not cached_columns:
                cached_columns = columns
                row_major = columns.T.copy()
            rows = np.flatnonzero(node_mask)
            cells = row_major.take(rows, axis=0)
            cells[:, -1] = columns[-1].take(rows)
            yield tree_no, node, cells

    def best_splits(
        self, counts: np.ndarray, candidate_slots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split slot and bin by Gini gain, churn rate and child sizes."""
        left_churners = counts[..., 1].cumsum(axis=2)
        left_size = left_churners + counts[..., 0].cumsum(axis=2)
        churners = left_churners[:, :1, -1:]
        size = left_size[:, :1, -1:]
        gains = (left_churners * size - churners * left_size) ** 2 / np.maximum(
            left_size * (size - left_size), 1
        )
        candidate_idx, split_bins = np.divmod(
            gains.reshape(len(candidate_slots), -1).argmax(axis=1), BINS
        )
        best_idx = (np.arange(len(candidate_slots)), candidate_idx, split_bins)
        size = size.ravel()
        is_split = (gains[best_idx] > 0) & (size >= self.settings.min_split_rows)
        child_sizes = np.column_stack([left_size[best_idx], size - left_size[best_idx]])
        churn_rates = churners.ravel() / np.maximum(size, 1)
        return (
            np.where(is_split, candidate_slots[best_idx[:2]], -1),
            split_bins,
            churn_rates,
            child_sizes,
        )

    def branch(self, group: pa.Table) -> pa.Table:
        """Build a node's subtree from its examples, one level at a time."""
        parts = group.to_pylist()
        columns = np.hstack(
            [unpack_block_columns(part, len(self.edges)) for part in parts]
        )
        (labels, draws), size = columns[-2:], columns.shape[1]
        tree_no = parts[0]["tree_no"]
        nodes = np.array([parts[0]["id"]])
        (rows, node_idx), unpooled_nodes, levels = (
            np.zeros((2, 0), np.intp),
            {0: np.arange(size)},
            [],
        )
        while len(nodes):
            may_split = self.may_split(nodes[0])
            candidate_slots = self.slots_to_try(tree_no, nodes)[
                :, : None if may_split else 1
            ]
            bins = (
                columns.take((size * slots).take(node_idx) + rows)
                for slots in candidate_slots.T
            )
            counts = _class_counts(
                bins, labels.take(rows), draws.take(rows), node_idx, len(nodes)
            )
            for i, node_rows in unpooled_nodes.items():
                counts[i] = _node_counts(columns, candidate_slots[i], node_rows)
            slots, split_bins, churn_rates, _ = self.best_splits(
                counts, candidate_slots
            )
            is_split = (slots >= 0) & may_split
            levels.append(
                {
                    "tree_no": np.full(len(nodes), tree_no, np.int32),
                    "id": nodes,
                    "slot": np.where(is_split, slots, -1),
                    "threshold": self.edges[slots, split_bins],
                    "churn_share": churn_rates,
                }
            )
            if not is_split.all():
                active_mask = is_split.take(node_idx)
                rows, node_idx = rows[active_mask], node_idx[active_mask]
            right_mask = columns.take(
                (size * slots).take(node_idx) + rows
            ) > split_bins.take(node_idx)
            left_child = 2 * is_split.cumsum() - 2
            children = {}
            for i, node_rows in unpooled_nodes.items():
                if is_split[i]:
                    node_right_mask = columns[slots[i]].take(node_rows) > int(
                        split_bins[i]
                    )
                    children[left_child[i]] = node_rows.compress(~node_right_mask)
                    children[left_child[i] + 1] = node_rows.compress(node_right_mask)
            rows, node_idx, unpooled_nodes = _pool_small_nodes(
                rows, left_child.take(node_idx) + right_mask, children
            )
            nodes = (2 * nodes[is_split, None] + [0, 1]).ravel()
        return _prune_subtree(levels)


def _pool_small_nodes(
    rows: np.ndarray, place: np.ndarray, nodes: dict[int, np.ndarray]
) -> tuple:
    """Pool the small `nodes`. Return the pooled rows, their node indices and the other nodes."""
    small_nodes = [
        i for i, node_rows in nodes.items() if len(node_rows) < LONE_NODE_ROWS
    ]
    return (
        np.concatenate([rows, *(nodes[i] for i in small_nodes)]),
        np.concatenate([place, *(np.full(len(nodes[i]), i) for i in small_nodes)]),
        {
            i: node_rows
            for i, node_rows in nodes.items()
            if len(node_rows) >= LONE_NODE_ROWS
        },
    )


def _prune_subtree(levels: list[dict[str, np.ndarray]]) -> pa.Table:
    """Prune splits whose two leaves predict the same class, as Spark ML does."""
    for children, parents in pairwise(reversed(levels)):
        are_leaves = (children["slot"] < 0).reshape(-1, 2).all(axis=1)
        left_pred, right_pred = (children["churn_share"] > 0.5).reshape(-1, 2).T
        parents["slot"][
            np.flatnonzero(parents["slot"] >= 0)[are_leaves & (left_pred == right_pred)]
        ] = -1
    nodes = {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }
    ids = nodes["id"]
    return pa.table(nodes).filter(
        (ids == ids[0]) | np.isin(ids // 2, ids[nodes["slot"] >= 0])
    )


def _class_counts(
    tried_bins: Iterable[np.ndarray],
    labels: np.ndarray,
    draws: np.ndarray,
    place: np.ndarray,
    nodes: int,
) -> np.ndarray:
    """Sum bootstrap counts by node, candidate slot, bin and label; `place` maps rows to nodes."""
    offsets = BINS * (2 * place + labels.astype(np.intp))
    weights = draws.astype(np.float64)
    counts = [
        np.bincount(offsets + bins, weights, 2 * BINS * nodes) for bins in tried_bins
    ]
    histograms = [slot_counts.reshape(nodes, 2, BINS) for slot_counts in counts]
    return np.stack(histograms, axis=1, dtype=np.float64).swapaxes(2, 3)


def _node_counts(
    columns: np.ndarray, slots: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute `_class_counts` for a single node's `rows`, pairing slots to halve the additions."""
    label_offsets = BINS * columns[-2].take(rows)
    weights = columns[-1].take(rows).astype(np.float64)
    joint_counts = np.empty((math.ceil(len(slots) / 2), 2, BINS, BINS))
    for pair_counts, (slot_a, slot_b) in zip(
        joint_counts, np.resize(slots, (len(joint_counts), 2)).tolist()
    ):
        flat_idx = (label_offsets + columns[slot_a].take(rows)) * np.uint16(
            BINS
        ) + columns[slot_b].take(rows)
        pair_counts[:] = np.bincount(flat_idx, weights, pair_counts.size).reshape(
            pair_counts.shape
        )
    marginals = np.stack(
        [joint_counts @ np.ones(BINS), np.ones(BINS) @ joint_counts], axis=1
    )
    return marginals.reshape(-1, 2, BINS)[: len(slots)].swapaxes(1, 2)


def _pack_cells(cells: np.ndarray) -> dict:
    return {"size": len(cells), "cells": _compress(cells.T)}


def _compress(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def _decompress(compressed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, size, "zstd"), np.uint8)
