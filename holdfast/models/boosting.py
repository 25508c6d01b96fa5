"""Distributed gradient boosting using histograms aggregated over cached blocks of binned features.

The algorithm follows Spark ML: fit the first tree to the labels and each later tree to the
pseudo-residuals, choosing splits by squared error. Spark ML processes one object per example and
shuffles at every level. Here each level is a single stage over feature bundles, and a histogram is
built only for the smaller child of a split; its sibling's is derived by subtraction from the parent.

The root is node 1, and node n has children 2n and 2n + 1.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from holdfast.models.batches import FAN_IN, sigmoid
from holdfast.models.branches import BINS, bin_examples, unpack_block_columns
from holdfast.models.bundles import FeatureBundles
from holdfast.models.examples import Examples
from holdfast.settings import BoostingSettings
from holdfast.sources.tables import create_local_df

# Each task returns the histograms for a whole level, and their number doubles with every level.
MAX_DEPTH = 8
ROUNDS_PER_CACHE = 5
ROUNDS_PER_CHECKPOINT = 10 * ROUNDS_PER_CACHE
# Above the number of objects a task allocates, but below the number its imported libraries hold.
MAX_TRACKED_OBJECTS = 20_000
# Multiples of this step sum exactly, so the trees do not depend on summation order.
_QUANTISATION_STEP = 2.0**-24
_NODES_SCHEMA = "tree_no int, id bigint, slot bigint, threshold double, log_odds double"


@dataclass(frozen=True)
class _Tree:
    """A tree stored as each node's margin contribution and each split's (slot, threshold bin)."""

    tree_no: int
    log_odds: dict[int, float] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)

    def reached(
        self, get_bins: Callable[[int], np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Return each example's leaf node id. `splits` must be ordered with parents first."""
        nodes = np.ones(
            num_rows, np.min_scalar_type(2 * max(self.splits, default=0) + 1)
        )
        for node, (slot, split_bin) in self.splits.items():
            goes_right = (get_bins(slot) > split_bin).view(np.uint8)
            nodes += (nodes == node).view(np.uint8) * (nodes + goes_right)
        return nodes

    def rows(self, edges: np.ndarray) -> Iterator[dict]:
        """Yield one record per node in the output schema of `fit_boosted_trees`."""
        for node, log_odds in self.log_odds.items():
            slot, split_bin = self.splits.get(node, (-1, 0))
            split = {"slot": slot, "threshold": float(edges[slot, split_bin])}
            yield {"tree_no": self.tree_no, "id": node, **split, "log_odds": log_odds}


@dataclass
class _Block:
    """A block of examples with bundled feature bins, -1/+1 labels and log-odds margins."""

    block_no: int
    bins: FeatureBundles | np.ndarray
    signs: np.ndarray
    margins: np.ndarray

    def __post_init__(self) -> None:
        if isinstance(self.bins, np.ndarray):
            self.bins = FeatureBundles.of(self.bins)

    @classmethod
    def of(cls, row: Row, slots: int) -> _Block:
        """Deserialise a stored block and initialise its margins to zero."""
        columns = unpack_block_columns(row, slots)
        signs = 2 * columns[slots].astype(np.int8) - 1
        return cls(row["block"], columns[:slots], signs, np.zeros(len(signs)))

    def after(self, trees: Sequence[_Tree]) -> _Block:
        """Return a copy of the block with the predictions of `trees` added to its margins."""
        margins = self.margins
        get_bins = cache(self.bins.bins)
        for tree in trees:
            log_odds = np.bincount(list(tree.log_odds), list(tree.log_odds.values()))
            margins = margins + log_odds.take(tree.reached(get_bins, len(margins)))
        return replace(self, margins=margins)

    def take(self, indices: np.ndarray) -> _Block:
        """Return a block of the examples at `indices`."""
        parts = (part.take(indices) for part in (self.bins, self.signs, self.margins))
        return _Block(self.block_no, *parts)

    def sums(
        self,
        tree: _Tree,
        nodes: list[int],
        fraction: float,
        seed: int,
        pending: Sequence[_Tree] = (),
    ) -> np.ndarray:
        """Build (target sum, count) histograms by node, slot and bin for this round's subsample.

        The `pending` trees are not yet in the margins and are evaluated only on sampled examples.
        """
        rng = np.random.default_rng([seed % 2**64, tree.tree_no, self.block_no, 3])
        node_to_position = np.full(2**MAX_DEPTH, -1, np.int16)
        node_to_position[nodes] = np.arange(len(nodes))
        positions = node_to_position.take(tree.reached(self.bins.bins, len(self.signs)))
        indices = np.flatnonzero(
            (positions >= 0) & (rng.random(len(positions)) < fraction)
        )
        sampled = self.take(indices).after(pending)
        targets = sampled.signs.astype(np.float64)
        if tree.tree_no > 1:
            targets *= 4 * sigmoid(-targets * sampled.margins)
        # One complex addition accumulates both the target (real) and the count (imaginary).
        stats = np.rint(targets / _QUANTISATION_STEP) * _QUANTISATION_STEP + 1j
        histograms = sampled.bins.sums(stats, positions.take(indices), len(nodes))
        return histograms.view(np.float64).reshape(*histograms.shape, 2)


def fit_boosted_trees(
    examples: Examples, settings: BoostingSettings, seed: int
) -> DataFrame:
    """Fit boosted trees and return one (tree_no, id, slot, threshold, log_odds) row per node.

    Values <= threshold go to the left child. A leaf has slot -1 and adds its log_odds to the margin.
    The result does not depend on the cluster or on how the input is partitioned.
    """
    edges, binned = bin_examples(examples)
    blocks = _cache_blocks(binned.rdd.map(partial(_Block.of, slots=len(edges))))
    nodes, pending = [], []
    try:
        for tree_no in range(1, settings.trees + 1):
            if len(pending) == ROUNDS_PER_CACHE:
                stale, updated = blocks, blocks.map(
                    partial(_Block.after, trees=pending)
                )
                blocks = _cache_blocks(
                    updated, pending[-1].tree_no % ROUNDS_PER_CHECKPOINT == 0
                )
                stale.unpersist()
                pending = []
            pending.append(_grow_tree(blocks, pending, tree_no, settings, seed))
            nodes += pending[-1].rows(edges)
    finally:
        blocks.unpersist()
    return create_local_df(examples.rows.sparkSession, nodes, _NODES_SCHEMA)


def _cache_blocks(blocks: RDD, checkpoint: bool = False) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if checkpoint:
        blocks.checkpoint()
    blocks.count()
    return blocks


def _grow_tree(
    blocks: RDD,
    pending: list[_Tree],
    tree_no: int,
    settings: BoostingSettings,
    seed: int,
) -> _Tree:
    """Fit one tree in one pass per level. Margins in `blocks` exclude the `pending` trees."""
    tree = _Tree(tree_no)
    weight = 2.0 if tree_no == 1 else 2.0 * settings.learning_rate
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))

    def build_histograms(nodes: list[int]) -> dict[int, np.ndarray]:
        partials = blocks.mapPartitions(
            partial(_task_sums, (tree, nodes, settings.subsample, seed, pending))
        )
        return dict(zip(nodes, partials.treeReduce(add, reduce_depth)))

    level = build_histograms([1])
    total, count = level[1][0].sum(axis=0)
    tree.log_odds[1] = float(weight * total / max(count, 1))
    for depth in range(1, settings.max_depth + 1):
        smaller_children = []
        for node, hist in level.items():
            if split := _best_split(hist):
                slot, split_bin = tree.splits[node] = split
                left, right = (
                    side.sum(axis=0) for side in np.split(hist[slot], [split_bin + 1])
                )
                for child, (total, count) in enumerate((left, right), 2 * node):
                    tree.log_odds[child] = float(weight * total / count)
                smaller_children.append(2 * node + int(right[1] < left[1]))
        if not smaller_children or depth == settings.max_depth:
            break
        histograms = build_histograms(smaller_children)
        level = histograms | {
            node ^ 1: level[node // 2] - hist for node, hist in histograms.items()
        }
    return tree


def _task_sums(arguments: tuple, blocks: Iterator[_Block]) -> Iterator[np.ndarray]:
    """Compute the histograms of each block in a partition.

    A reused Python worker runs garbage collection after every task, and scanning its imported
    libraries takes as long as building the histograms, so those objects are frozen once per worker.
    """
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
    return (block.sums(*arguments) for block in blocks)


def _best_split(hist: np.ndarray) -> tuple[int, int] | None:
    """Return the (slot, threshold bin) that most reduces squared error, or None if none does."""
    left_total, n_left = np.moveaxis(hist.cumsum(axis=1), 2, 0)
    total, count = left_total[0, -1], n_left[0, -1]
    gains = (left_total * count - total * n_left) ** 2 / np.maximum(
        n_left * (count - n_left), 1
    )
    return divmod(int(gains.argmax()), BINS) if gains.max() > 0 else None
