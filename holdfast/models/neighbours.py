"""Exact and approximate (fixed cost per point) k-nearest-neighbour search over encoded rows.

A point is shuffled as its standardised `numbers` and its category `codes`, and is one-hot encoded
only inside the task that computes distances. Both searches sort the points so that similar ones
are adjacent, split them into equal-sized blocks and search within each block. Duplicate points
cause no skew, as they simply span several blocks.

The approximate search repeats this for several sort orders. The exact search uses the distance to
a point's k-th neighbour in its own block as a search radius, then probes the blocks whose bounding
box lies within that radius. Those tend to be adjacent, so consecutive blocks are grouped into
regions, and a point is shuffled once per region rather than once per block. The region boxes form
a bounding box hierarchy, so each point is tested against only a few of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from holdfast.functions.literals import literal_list
from holdfast.models.batches import to_list_array, to_matrix
from holdfast.operators.grouping import aggregate, union_all
from holdfast.operators.ordering import with_row_index
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import arrow_schema

MAX_BROADCAST_NODES = 1_000_000

_POINT_COLUMNS = ["row_id", "numbers", "codes"]
_FEATURES_SCHEMA = "numbers array<double>, codes array<int>"
_BOUNDING_BOX_COLUMNS = ["low", "high", "present"]
_BOUNDING_BOX_SCHEMA = "low array<double>, high array<double>, present array<bigint>"
_NEIGHBOURS_SCHEMA = "row_id bigint, ids array<bigint>, distances array<double>"
_LOCAL_RESULT_SCHEMA = f"{_NEIGHBOURS_SCHEMA}, {_FEATURES_SCHEMA}, home bigint, radius double, node int, {_BOUNDING_BOX_SCHEMA}"
_PROBE_SCHEMA = (
    f"row_id bigint, {_FEATURES_SCHEMA}, home bigint, radius double, node bigint"
)
_ROWS_PER_CHUNK = 64


@dataclass(frozen=True)
class SearchConfig:
    """Partitioning settings. Approximate search checks `orders * block_rows` candidates per point."""

    orders: int = 4
    block_rows: int = 1024
    boxes_per_box: int = 128
    visitors_per_task: int = 20_000
    blocks_per_region: int = 16
    region_visitors_per_task: int = 80_000


def approximate_neighbours(
    points: DataFrame, k: int, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return k approximate neighbours per `row_id`, with the same schema as `nearest_neighbours`.

    Each sort order starts at a different categorical feature and omits the ones just before it, so
    points that differ in few features share a block in at least one order.
    """
    replicated_df = points.selectExpr(
        *_POINT_COLUMNS, f"explode(sequence(0, {search.orders - 1})) AS turn"
    )
    offset = f"turn * size(codes) DIV {search.orders}"
    rotated_codes = f"slice(codes || codes, 1 + {offset}, size(codes) - size(codes) DIV {search.orders})"
    shift = f"turn / {search.orders + 1}"
    sorted_df, num_rows = _sort_by_z_order(
        replicated_df, f"array_prepend({rotated_codes}, turn)", shift
    )
    num_blocks = search.orders * math.ceil(
        num_rows / search.orders / max(search.block_rows, 2 * k + 2)
    )
    by_block = _partition_by_block(sorted_df, num_rows, num_blocks).groupBy("node")
    return _rank_neighbours(
        by_block.applyInArrow(
            lambda block: _search_block(block, block, k)[0], _NEIGHBOURS_SCHEMA
        ),
        k,
    )


def nearest_neighbours(
    points: DataFrame, k: int, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the k nearest other points per `row_id`, by Euclidean distance between model inputs.

    The result has row_id, neighbour_rank (1-based), neighbour_row_id and distance, and does not
    depend on how the input is partitioned.
    """
    sorted_df, num_rows = _sort_by_z_order(points, "codes")
    num_blocks = math.ceil(num_rows / search.block_rows)
    num_regions = math.ceil(num_blocks / search.blocks_per_region)
    by_region = _partition_by_region(
        _partition_by_block(sorted_df, num_rows, num_blocks), search
    ).groupBy("node")
    local_df = by_region.applyInArrow(
        lambda region: _search_local_region(region, k), _LOCAL_RESULT_SCHEMA
    )
    if num_regions <= 1:
        return _rank_neighbours(local_df, k)
    local_df = materialize(local_df)
    remote_df = _cogroup_by_node(
        _find_candidate_regions(local_df, num_regions, search),
        local_df.filter("home IS NOT NULL").select(*_POINT_COLUMNS, "home", "node"),
        lambda queries, region: _search_candidate_blocks(
            queries, _split_by_key(region, "home"), k
        ),
        _NEIGHBOURS_SCHEMA,
        search.region_visitors_per_task,
    )
    return _rank_neighbours(remote_df.union(local_df.select(remote_df.columns)), k)


def _sort_by_z_order(
    points: DataFrame, leading_key: str, shift: str = "0"
) -> tuple[DataFrame, int]:
    """Apply `with_row_index`, ordering by `leading_key` and then the Z-order of the shifted numbers.

    The sort keys are projected as columns first to avoid recomputing them for every comparison.
    """
    # Quantise each number into 256 buckets and space out the bits to interleave with six others.
    spread_bits = literal_list(
        sum((bucket >> bit & 1) << 7 * bit for bit in range(8)) for bucket in range(256)
    )
    bucket = f"int(least(greatest(32 * (number + {shift}) + 128, 0), 255))"
    interleave = f"(code, number) -> 2 * code + array({spread_bits})[{bucket}]"
    z_order = f"aggregate(slice(numbers, 1, 7), 0L, {interleave}) AS curve"
    keyed_df = points.selectExpr(*_POINT_COLUMNS, f"{leading_key} AS lead", z_order)
    return with_row_index(keyed_df, ["lead", "curve", "row_id"])


def _partition_by_block(
    sorted_df: DataFrame, num_rows: int, num_blocks: int
) -> DataFrame:
    block_id = (
        f"CAST(place AS decimal(19)) * {num_blocks} DIV {max(num_rows, 1)} AS node"
    )
    num_partitions = min(
        max(num_blocks, 1), get_shuffle_partitions(sorted_df.sparkSession)
    )
    return sorted_df.selectExpr(*_POINT_COLUMNS, block_id).repartition(
        num_partitions, "node"
    )


def _partition_by_region(df: DataFrame, search: SearchConfig) -> DataFrame:
    """Repartition points by region, with the block ID as `home` and the region ID as `node`.

    Regions are assigned round-robin, since hash collisions would skew the partitions. Spark
    optimises away the preceding shuffle by block.
    """
    region_id = expr(f"int(node DIV {search.blocks_per_region})")
    partitioned_df = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), region_id
    )
    return partitioned_df.select(
        *_POINT_COLUMNS, col("node").alias("home"), region_id.alias("node")
    )


def _rank_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    distinct_candidates = (
        "array_distinct(flatten(collect_list(arrays_zip(distances, ids))))"
    )
    nearest_df = aggregate(
        candidates_df,
        ["row_id"],
        f"slice(sort_array({distinct_candidates}), 1, {k}) AS nearest",
    )
    return nearest_df.selectExpr("row_id", "posexplode(nearest)").selectExpr(
        "row_id",
        "pos + 1 AS neighbour_rank",
        "col.ids AS neighbour_row_id",
        "col.distances AS distance",
    )


def _squared_distances(left: tuple, right: tuple) -> np.ndarray:
    """Compute squared distances between (numbers, codes) pairs, as if codes were one-hot encoded."""
    active_slots = (left[1] >= 0).astype(np.int8) + (right[1] >= 0)
    return ((left[0] - right[0]) ** 2).sum(axis=-1) + (
        (left[1] != right[1]) * active_slots
    ).sum(axis=-1)


def _to_dense_vectors(
    numbers: np.ndarray, codes: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Build dense vectors, one-hot encoding only the category slots that occur in a block."""
    one_hot = np.zeros((len(codes), len(slots)))
    rows, features = np.nonzero(np.isin(codes, slots))
    one_hot[rows, slots.searchsorted(codes[rows, features])] = 1
    return np.hstack([numbers, one_hot])


def _search_block(
    queries: pa.Table, block: pa.Table, k: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's k nearest points in a block, and their distances as a matrix."""
    is_self_join, block = queries is block, block.sort_by("row_id")
    ids = block["row_id"].to_numpy()
    k = min(k, len(block) - is_self_join)
    query_features, block_features = (
        (to_matrix(t["numbers"]), to_matrix(t["codes"])) for t in (queries, block)
    )
    slots = np.unique(block_features[1][block_features[1] >= 0])
    block_vectors = _to_dense_vectors(*block_features, slots)
    query_vectors = _to_dense_vectors(*query_features, slots)
    squared_norms = np.einsum("ij,ij->i", block_vectors, block_vectors)
    scaled_transpose = -2 * block_vectors.T
    self_indices = ids.searchsorted(queries["row_id"].to_numpy())
    neighbour_indices = np.empty((len(queries), k), np.intp)
    for start in range(0, len(queries), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        scores = query_vectors[chunk] @ scaled_transpose
        scores += squared_norms
        rows = np.arange(len(scores))
        if is_self_join:
            scores[rows, self_indices[chunk]] = np.inf
        for rank in range(k):
            neighbour_indices[chunk, rank] = scores.argmin(axis=1)
            scores[rows, neighbour_indices[chunk, rank]] = np.inf
    pairs = [part[:, None] for part in query_features], [
        part[neighbour_indices] for part in block_features
    ]
    distances = np.sqrt(_squared_distances(*pairs))
    columns = [
        queries["row_id"],
        to_list_array(ids[neighbour_indices]),
        to_list_array(distances),
    ]
    return pa.table(columns, ["row_id", "ids", "distances"]), distances


def _category_bitmasks(codes: np.ndarray) -> np.ndarray:
    """Map each category code to one of 62 bits, reserving the lowest bit for no category."""
    return np.where(codes < 0, 1, np.int64(2) << codes % 62)


def _bounding_box(
    low: np.ndarray, high: np.ndarray, bitmasks: np.ndarray
) -> dict[str, pa.Array]:
    """Compute the bounding box of points or boxes, as numeric ranges and category bitmasks."""
    return {
        "low": to_list_array(np.fmin.reduce(low, axis=0, keepdims=True)),
        "high": to_list_array(np.fmax.reduce(high, axis=0, keepdims=True)),
        "present": to_list_array(np.bitwise_or.reduce(bitmasks, axis=0, keepdims=True)),
    }


def _bounding_box_from_points(points: pa.Table) -> pa.Table:
    numbers = to_matrix(points["numbers"])
    return pa.table(
        _bounding_box(numbers, numbers, _category_bitmasks(to_matrix(points["codes"])))
    )


def _split_by_key(table: pa.Table, key: str) -> list[pa.Table]:
    return [table.filter(pc.equal(table[key], value)) for value in table[key].unique()]


def _search_local_block(block: pa.Table, k: int) -> pa.Table:
    """Find each point's neighbours within its own block and derive its search `radius`."""
    neighbours, distances = _search_block(block, block, k)
    has_k_neighbours = distances.shape[1] == k
    return pa.table(
        {
            **dict(zip(neighbours.column_names, neighbours.columns)),
            "numbers": to_list_array(to_matrix(block["numbers"])),
            "codes": to_list_array(to_matrix(block["codes"])),
            "home": block["home"],
            "radius": (
                distances.max(axis=1)
                if has_k_neighbours
                else np.full(len(block), np.inf)
            ),
            "node": block["node"],
        }
    )


def _search_remote_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Search a block, keeping results only for queries with a neighbour inside their radius."""
    neighbours, distances = _search_block(queries, block, k)
    return neighbours.filter(distances.min(axis=1) < queries["radius"].to_numpy())


def _search_candidate_blocks(
    queries: pa.Table, blocks: list[pa.Table], k: int
) -> Iterator[pa.Table]:
    """Probe each block with the queries from other blocks whose radius overlaps its bounding box."""
    query_block_ids = queries["home"].to_numpy()
    boxes = pa.concat_tables(map(_bounding_box_from_points, blocks))
    for block, in_radius in zip(blocks, _boxes_within_radius(queries, boxes)):
        remote_queries = queries.filter(
            in_radius & (query_block_ids != block["home"][0].as_py())
        )
        if remote_queries.num_rows:
            yield _search_remote_block(remote_queries, block, k)


def _search_local_region(region: pa.Table, k: int) -> pa.Table:
    """Return a region's within-block results, cross-block results and block boxes in one table."""
    blocks = _split_by_key(region, "home")
    local_results = pa.concat_tables(_search_local_block(block, k) for block in blocks)
    cross_block_results = _search_candidate_blocks(
        local_results.select([*_POINT_COLUMNS, "home", "radius"]), blocks, k
    )
    boxes = (
        _bounding_box_from_points(block).append_column("node", block["node"][:1])
        for block in blocks
    )
    return pa.concat_tables(
        [local_results, *cross_block_results, *boxes], promote_options="default"
    )


def _box_bounds(boxes: pa.Table) -> list[np.ndarray]:
    return [to_matrix(boxes[name]) for name in _BOUNDING_BOX_COLUMNS]


def _merge_bounding_boxes(boxes: pa.Table, key: str) -> pa.Table:
    return pa.table({"box": boxes[key][:1], **_bounding_box(*_box_bounds(boxes))})


def _boxes_within_radius(
    queries: pa.Table | pa.RecordBatch, boxes: pa.Table
) -> list[np.ndarray]:
    """Return a boolean mask per box, marking the queries whose search radius overlaps it."""
    numbers = to_matrix(queries["numbers"])
    query_bits = _category_bitmasks(to_matrix(queries["codes"]))
    masks = []
    for low, high, box_bits in zip(*_box_bounds(boxes)):
        gaps = numbers.clip(low, high) - numbers
        mismatch_costs = (query_bits & box_bits == 0) * (
            2 - ((query_bits | box_bits) & 1)
        )
        min_squared_distances = np.einsum("ij,ij->i", gaps, gaps) + mismatch_costs.sum(
            axis=1
        )
        masks.append(min_squared_distances < queries["radius"].to_numpy() ** 2)
    return masks


def _route_queries_to_boxes(queries: pa.Table | pa.RecordBatch, boxes: pa.Table):
    """Emit each query once for every `box` that has a sub-box within the query's radius."""
    box_groups = _split_by_key(boxes, "box")
    merged_boxes = pa.concat_tables(
        _merge_bounding_boxes(sub_boxes, "box") for sub_boxes in box_groups
    )
    masks = _boxes_within_radius(queries, merged_boxes)
    for sub_boxes, mask in zip(box_groups, masks):
        if len(sub_boxes) > 1 and mask.any():
            mask[np.flatnonzero(mask)] = np.any(
                _boxes_within_radius(queries.filter(mask), sub_boxes), axis=0
            )
    box_indices, query_indices = np.nonzero(masks)
    return queries.take(query_indices).append_column(
        "node", pa.array(merged_boxes["box"].to_numpy()[box_indices])
    )


def _cogroup_by_node(
    probe_df: DataFrame,
    build_df: DataFrame,
    probe_fn: Callable,
    schema: str,
    probes_per_task: int,
) -> DataFrame:
    """Cogroup probe and build rows by node, salting skewed nodes across several tasks.

    Build rows sort first, so a task buffers them and holds only one probe batch at a time.
    `probe_fn` takes the probe batch and the build rows and returns any number of tables.
    """
    probe_df = materialize(probe_df)
    probe_columns = probe_df.drop("node").columns
    build_columns = build_df.columns
    task_counts_df = aggregate(
        probe_df, ["node"], f"int(ceil(count(*) / {probes_per_task})) AS tasks"
    )
    skewed_df = task_counts_df.filter("tasks > 1")
    if num_skewed_nodes := skewed_df.count():
        skewed_df = materialize(skewed_df)
        skewed_df = (
            broadcast(skewed_df)
            if num_skewed_nodes <= MAX_BROADCAST_NODES
            else skewed_df
        )
        probe_df = probe_df.join(skewed_df, "node", "left").selectExpr(
            *probe_df.columns, "pmod(hash(row_id), coalesce(tasks, 1)) AS task"
        )
        build_df = build_df.join(skewed_df, "node", "left").selectExpr(
            *build_df.columns, "explode(sequence(0, coalesce(tasks, 1) - 1)) AS task"
        )
    output_schema = arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_tables = []
        for table in map(pa.table, batches):
            num_build_rows = pc.sum(table["is_resident"]).as_py()
            if num_build_rows:
                build_tables.append(table[:num_build_rows].select(build_columns))
            if num_build_rows < len(table):
                for result in probe_fn(
                    table[num_build_rows:].select(probe_columns),
                    pa.concat_tables(build_tables),
                ):
                    yield from result.cast(output_schema).to_batches()

    partition_id = "int(node + task)" if num_skewed_nodes else "int(node)"
    return (
        union_all([build_df, probe_df])
        .selectExpr("*", f"{partition_id} AS lane", "radius IS NULL AS is_resident")
        .repartitionById(get_shuffle_partitions(probe_df.sparkSession), "lane")
        .sortWithinPartitions("lane", "node", desc("is_resident"))
        .groupBy("lane", "node")
        .applyInArrow(process_group, schema)
    )


def _find_candidate_regions(
    local_df: DataFrame, num_regions: int, search: SearchConfig
) -> DataFrame:
    """Return a row per point and remote region (as `node`) that may contain a nearer neighbour."""
    boxes_df = local_df.filter("low IS NOT NULL").selectExpr(
        "bigint(node) AS box", *_BOUNDING_BOX_COLUMNS
    )
    levels = []
    while num_regions > search.boxes_per_box:
        levels.append(
            materialize(
                boxes_df.selectExpr("*", f"box DIV {search.boxes_per_box} AS node")
            )
        )
        by_parent = levels[-1].groupBy("node")
        boxes_df = by_parent.applyInArrow(
            lambda children: _merge_bounding_boxes(children, "node"),
            f"box bigint, {_BOUNDING_BOX_SCHEMA}",
        )
        num_regions = math.ceil(num_regions / search.boxes_per_box)
    root_boxes = boxes_df.toArrow()
    points = local_df.filter("radius > 0").select(*_POINT_COLUMNS, "home", "radius")
    probe_df = points.mapInArrow(
        lambda batches: (_route_queries_to_boxes(b, root_boxes) for b in batches),
        _PROBE_SCHEMA,
    )
    probes_per_task = search.visitors_per_task
    for level_df in reversed(levels):
        probe_df = _cogroup_by_node(
            probe_df,
            level_df,
            lambda *args: [_route_queries_to_boxes(*args)],
            _PROBE_SCHEMA,
            probes_per_task,
        )
    return probe_df.filter(f"node != home DIV {search.blocks_per_region}")
