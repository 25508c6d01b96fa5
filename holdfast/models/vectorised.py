"""Models stored as flat arrays for vectorised inference on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.errors import HoldfastError
from holdfast.functions.literals import lookup
from holdfast.models.batches import sigmoid
from holdfast.models.model import Model
from holdfast.schema import NUMERIC

# Up to this depth, evaluating every split of a tree is cheaper than a per-row node lookup.
TOP_LEVELS = 5


class InputLayout:
    """Maps each feature used by a set of models to a column of a shared input matrix.

    Category codes start at 1, with 0 reserved for categories unknown to every model.
    """

    def __init__(self) -> None:
        self.codes: dict[str, dict[str, int]] = {}

    def place(self, feature: str, category: str | None) -> tuple[int, int]:
        """Return the column index and category code (0 if numeric), registering them if new."""
        category_codes = self.codes.setdefault(feature, {})
        code = (
            0
            if feature in NUMERIC
            else category_codes.setdefault(category, len(category_codes) + 1)
        )
        return list(self.codes).index(feature), code

    def inputs(self) -> list[str]:
        """Return SQL expressions that select numeric features as doubles and categories as codes."""
        exprs = [
            (
                f"double({name})"
                if name in NUMERIC
                else lookup(f"string({name})", category_codes, 0)
            )
            for name, category_codes in self.codes.items()
        ]
        return [f"{expr} AS input_{index}" for index, expr in enumerate(exprs or ["0"])]

    @staticmethod
    def matrix(inputs: Sequence[pa.Array]) -> np.ndarray:
        """Convert a batch of `inputs` to a column-major matrix."""
        return np.array(
            [array.to_numpy(zero_copy_only=False) for array in inputs], np.float64
        ).T


class FlatTrees:
    """The nodes of a tree ensemble in shared arrays. A leaf's child pointers refer to itself.

    Values are binned once by their column's `cuts`, so traversal compares small integers. Each
    split then tests whether a bin lies in its range: a threshold and above, or a single category.
    """

    def __init__(self, trees: pa.Table, layout: InputLayout) -> None:
        tree_sizes = pc.list_value_length(trees["nodes"]).to_numpy()
        nodes = pa.Table.from_struct_array(pc.list_flatten(trees["nodes"]))
        split_indices = np.flatnonzero(nodes["leaf"].is_null().to_numpy())
        splits = nodes.take(split_indices)
        self.rounds = trees["tree_no"].to_numpy()
        self.roots = np.cumsum(tree_sizes) - tree_sizes
        self.leaf_or_threshold = pc.coalesce(
            nodes["leaf"], nodes["threshold"]
        ).to_numpy()
        self.columns = np.zeros(len(nodes), np.intp)
        self.columns[split_indices], codes = self._places_of(splits, layout).T
        self.children = np.repeat(np.arange(len(nodes)), 2).reshape(-1, 2)
        root_offsets = np.repeat(self.roots, tree_sizes)[split_indices]
        for child_index, side in enumerate(("high", "low")):
            self.children[split_indices, child_index] = (
                root_offsets + splits[side].to_numpy()
            )
        self.depth = self._longest_walk(tree_sizes.max())
        self.children[split_indices] = self._by_span(split_indices, codes)
        self.cuts, self.firsts, self.widths = self._spans(split_indices, codes)

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf value of every row, one tree at a time."""
        bins = np.zeros(matrix.shape, self.firsts.dtype)
        for column, bin_edges in self.cuts.items():
            bins[:, column] = bin_edges.searchsorted(matrix[:, column], "right")
        row_starts = np.arange(len(matrix)) * matrix.shape[1]
        bins_by_column = np.ascontiguousarray(bins.T)
        top_levels = min(self.depth, TOP_LEVELS)
        for root in self.roots:
            node = self._below(root, top_levels, bins_by_column)
            for _ in range(self.depth - top_levels):
                # Bins are unsigned, so a bin below the range wraps around to above it.
                offsets = bins.take(
                    row_starts + self.columns.take(node)
                ) - self.firsts.take(node)
                node = self.children.take(
                    node + node + (offsets > self.widths.take(node))
                )
            yield np.broadcast_to(self.leaf_or_threshold.take(node), len(matrix))

    def _below(
        self, root: int, num_levels: int, bins_by_column: np.ndarray
    ) -> np.ndarray:
        """Return the node each row reaches after `num_levels` steps, comparing whole columns.

        Working bottom-up, each split propagates the path of the child that the row takes.
        """
        nodes = [np.array([root])]
        for _ in range(num_levels):
            nodes.append(self.children[nodes[-1]].ravel())
        paths = np.zeros((2, 1), np.uint8)
        for height, level in enumerate(reversed(nodes[:-1])):
            offsets = bins_by_column.take(self.columns[level], axis=0)
            offsets -= self.firsts[level, None]
            selected_paths = (offsets > self.widths[level, None]).view(np.uint8)
            if height:
                selected_paths *= paths[1::2] - paths[::2] + 2**height
                selected_paths += paths[::2]
            paths = selected_paths
        return nodes[-1].take(paths[0])

    def _by_span(self, split_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each split's children, ordered as (in range, out of range)."""
        thresholds, (high, low) = (
            self.leaf_or_threshold[split_indices],
            self.children[split_indices].T,
        )
        inside_goes_low = np.where(codes, 1 < thresholds, False)
        outside_goes_low = np.where(codes, 0 < thresholds, ~np.isnan(thresholds))
        return np.where([inside_goes_low, outside_goes_low], low, high).T

    def _spans(self, split_indices: np.ndarray, codes: np.ndarray) -> tuple:
        """Return the bin edges per column, and each node's first bin and number of further bins."""
        columns = self.columns[split_indices]
        lower_bounds = np.where(codes, codes, self.leaf_or_threshold[split_indices])
        bin_edges = {}
        bin_ranges = np.zeros((2, len(self.columns)), np.intp)
        for column in np.unique(columns).tolist():
            column_splits = np.flatnonzero(columns == column)
            is_categorical = codes[column_splits[0]] > 0
            values = np.unique(lower_bounds[column_splits])
            bin_edges[column] = (
                np.union1d(values, values + 1) if is_categorical else values
            )
            first_bins = bin_edges[column].searchsorted(
                lower_bounds[column_splits], "right"
            )
            bin_ranges[0, split_indices[column_splits]] = first_bins
            bin_ranges[1, split_indices[column_splits]] = (
                0 if is_categorical else len(values) - first_bins
            )
        max_bin = max(map(len, bin_edges.values()), default=0)
        return bin_edges, *bin_ranges.astype(np.min_scalar_type(max_bin))

    @staticmethod
    def _places_of(splits: pa.Table, layout: InputLayout) -> np.ndarray:
        """Return the (column index, category code) of each split.

        Millions of splits share a few dozen inputs, so each distinct input is looked up only once.
        """
        features, categories = (
            pc.dictionary_encode(splits[name].combine_chunks(), null_encoding="encode")
            for name in ("feature", "category")
        )
        pair_keys = (
            features.indices.to_numpy() * len(categories.dictionary)
            + categories.indices
        )
        _, first_indices, inverse_indices = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        layout_entries = [
            layout.place(features[index].as_py(), categories[index].as_py())
            for index in first_indices
        ]
        return np.reshape(layout_entries, (-1, 2))[inverse_indices]

    def _longest_walk(self, max_tree_size: int) -> int:
        level = self.roots
        for depth in range(max_tree_size):
            internal_nodes = level[self.children[level, 0] != level]
            if not len(internal_nodes):
                return depth
            level = np.unique(self.children[internal_nodes])
        raise HoldfastError("a tree of the model has a walk that never reaches a leaf")


class FlatModel:
    """A model that scores matrices whose columns are defined by an `InputLayout`."""

    def __init__(self, model: Model, layout: InputLayout) -> None:
        self.intercept = model.intercept
        self.link = model.link
        self.terms = [
            (
                *layout.place(term.feature, term.category),
                term.center,
                term.spread,
                term.weight,
            )
            for term in model.terms
            if term.weight
        ]
        self.trees = (
            None if model.trees is None else FlatTrees(model.fetch_trees(), layout)
        )

    def margins(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the margins before the first tree and after each tree, updating one array in place."""
        margin = np.full(len(matrix), self.intercept, np.float64)
        with np.errstate(over="ignore", invalid="ignore"):
            for column, code, center, scale, weight in self.terms:
                x = matrix[:, column] == code if code else matrix[:, column]
                margin += weight * ((x - center) / scale)
        yield margin
        for leaf_values in self.trees.leaves(matrix) if self.trees else ():
            margin += leaf_values
            yield margin

    def margin(self, matrix: np.ndarray) -> np.ndarray:
        """Return the margin of each row after the last tree."""
        *_, margin = self.margins(matrix)
        return margin

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Return the churn probability of each row."""
        margin = self.margin(matrix)
        return sigmoid(margin) if self.link == "logit" else margin.clip(0, 1)
