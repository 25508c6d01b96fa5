"""Check that training optimizations keep the per-example cost low without changing results."""

import gc
import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from holdfast.models import boosting, branches, logistic, vectorised
from holdfast.models.examples import balance_examples, encode_table
from holdfast.models.vectorised import FlatTrees, InputLayout
from holdfast.settings import DEFAULTS, BoostingSettings, ForestSettings
from tests.test_branches import customers


@pytest.fixture(scope="module")
def examples(spark):
    return balance_examples(
        encode_table(customers(spark, 0), DEFAULTS), "none", DEFAULTS.data
    )


def one_hot_bins(num_rows):
    """Return one-hot bin indices for 16 synthetic features with three categories each."""
    categories = np.random.default_rng(0).integers(3, size=(16, 1, num_rows))
    is_set = categories == np.arange(3)[:, None]
    return (is_set * (branches.BINS - 1)).reshape(48, num_rows).astype(np.uint8)


def test_serialized_boosting_block_uses_well_under_one_byte_per_slot():
    block = boosting._Block(
        0, one_hot_bins(50_000), np.ones(50_000, np.int8), np.zeros(50_000)
    )
    assert len(pickle.dumps(block)) < 14 * 50_000


@pytest.mark.parametrize("size", [1, 256, 257, 5000])
def test_bundled_histograms_match_per_slot_histograms(size):
    rng = np.random.default_rng(1)
    numeric_bins = rng.integers(branches.BINS, size=(5, size), dtype=np.uint8)
    bins = np.vstack([numeric_bins, one_hot_bins(size)])
    signs = rng.choice([-1, 1], size)
    block = boosting._Block(0, bins, signs, np.zeros(size))
    tree = boosting._Tree(1, splits={1: (9, 7)})
    expected = np.zeros((2, len(bins), branches.BINS, 2))
    for row_bins, sign in zip(bins.T, signs):
        expected[int(row_bins[9] > 7), np.arange(len(bins)), row_bins] += sign, 1
    assert np.array_equal(block.sums(tree, [2, 3], 1.0, 42), expected)
    assert not block.sums(tree, [4], 1.0, 42).any()


def test_boosting_pass_limits_gc_tracked_objects_on_worker(spark):
    block = boosting._Block(0, one_hot_bins(100), np.ones(100, np.int8), np.zeros(100))
    gc_object_count = spark.sparkContext.accumulator(0)

    def yield_block_then_count_objects():
        yield block
        gc_object_count.add(len(gc.get_objects()))

    def simulate_new_worker(_):
        gc.unfreeze()
        return yield_block_then_count_objects()

    blocks = spark.sparkContext.range(1, numSlices=1).mapPartitions(simulate_new_worker)
    boosting._grow_tree(blocks, [], 1, BoostingSettings(max_depth=1), 1)
    assert 0 < gc_object_count.value < 20_000


@pytest.mark.parametrize("slots", [1, 9, 52])
def test_large_nodes_are_counted_separately_without_changing_the_tree(
    monkeypatch, slots
):
    rng = np.random.default_rng(slots)
    size = 60_000
    batch_sizes = []
    numeric_bins = rng.integers(branches.BINS, size=(4, size))
    labels = rng.integers(40, size=size) < numeric_bins[0]
    bins = np.vstack([numeric_bins, one_hot_bins(size)])[:slots]
    cells = np.vstack([bins, labels, rng.integers(1, 9, size)]).astype(np.uint8).T
    group = pa.Table.from_pylist(
        [{"tree_no": 1, "id": 1, **branches._pack_cells(cells)}]
    )
    edges = np.tile(np.arange(branches.BINS - 1.0), (slots, 1))
    builder = branches._TreeBuilder(ForestSettings(max_depth=9), 1, edges)
    count_fn = branches._class_counts

    def spy_class_counts(candidate_bins, labels, *args):
        batch_sizes.append(len(labels))
        return count_fn(candidate_bins, labels, *args)

    monkeypatch.setattr(branches, "_class_counts", spy_class_counts)
    subtree = builder.branch(group)
    assert sum(batch_sizes[:3]) < size / 10
    for row_threshold in (1, size):
        monkeypatch.setattr(branches, "LONE_NODE_ROWS", row_threshold)
        assert builder.branch(group) == subtree


def test_logistic_fit_reads_examples_once(spark, examples):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented = replace(
        examples, rows=examples.rows.mapInArrow(count_rows, examples.rows.schema)
    )
    (model,) = logistic.fit_logistic(instrumented, [0.1], 100)
    assert rows_read.value == examples.size and any(term.weight for term in model.terms)


def test_top_tree_levels_use_columnar_traversal():
    num_leaves = 2**vectorised.TOP_LEVELS
    layout = InputLayout()

    def make_midpoint_node(node_id):
        width = num_leaves >> node_id.bit_length() - 1
        start = node_id * width - num_leaves
        split = {"feature": "tenure", "category": "", "threshold": start + width / 2}
        leaf = float(start) if width == 1 else None
        return {**split, "low": 2 * node_id - 1, "high": 2 * node_id, "leaf": leaf}

    nodes = [make_midpoint_node(node_id) for node_id in range(1, 2 * num_leaves)]
    flat_trees = FlatTrees(pa.table({"tree_no": [1], "nodes": [nodes]}), layout)
    leaf_indices = flat_trees._below(
        0, vectorised.TOP_LEVELS, np.arange(num_leaves, dtype=np.uint8)[None]
    )
    assert flat_trees.leaf_or_threshold[leaf_indices].tolist() == list(
        range(num_leaves)
    )


@pytest.mark.parametrize("depth", [1, 4, 10])
def test_rank_based_traversal_matches_value_based_traversal(depth):
    rng = np.random.default_rng(depth)
    edge_cases = [np.nan, np.inf, -np.inf, -0.0, 0.5, 1.0, 2.0]
    values = np.append(np.repeat(edge_cases, 30), np.arange(-500, 500) / 4)

    def make_random_node(index):
        is_numeric = rng.random() < 0.6
        return {
            "feature": "tenure" if is_numeric else "contract",
            "category": "" if is_numeric else str(rng.choice(list("abd"))),
            "threshold": rng.choice(values if is_numeric else edge_cases),
            "low": 2 * index + 1,
            "high": 2 * index + 2,
            "leaf": float(index) if index >= 2**depth - 1 else None,
        }

    def traverse(nodes, tenure, contract):
        node = nodes[0]
        while node["leaf"] is None:
            x = tenure if node["feature"] == "tenure" else contract == node["category"]
            node = nodes[node["low" if x < node["threshold"] else "high"]]
        return node["leaf"]

    trees = [
        [make_random_node(i) for i in range(2 ** (depth + 1) - 1)] for _ in range(12)
    ]
    layout = InputLayout()
    codes = {name: layout.place("contract", name)[1] for name in "abcde"}
    flat_trees = FlatTrees(pa.table({"tree_no": range(12), "nodes": trees}), layout)
    rows = list(zip(rng.choice(values, 2000), rng.choice(list("abcdef"), 2000)))
    matrix = np.array([(codes.get(contract, 0), tenure) for tenure, contract in rows])
    expected = [[traverse(nodes, *row) for row in rows] for nodes in trees]
    assert np.array_equal(list(flat_trees.leaves(matrix)), expected)
