"""Tests for nearest neighbour search and SMOTE against a brute-force baseline."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from holdfast.models.balancing import minority_label, oversample
from holdfast.models.examples import encode_table
from holdfast.models.neighbours import (
    SearchConfig,
    approximate_neighbours,
    nearest_neighbours,
)
from holdfast.queries import training
from holdfast.settings import DEFAULTS, DataSettings
from holdfast.sources.tables import load
from tests.comparing import assert_same_rows
from tests.counters import work_done
from tests.samples import encode, read_rows, collect_rows

POINTS_SCHEMA = "row_id long, numbers array<double>, codes array<int>"
# Small enough that a few hundred points need nested bounding boxes and several tasks per block.
SMALL_BLOCK_SEARCH = SearchConfig(
    block_rows=12,
    boxes_per_box=6,
    visitors_per_task=25,
    blocks_per_region=2,
    region_visitors_per_task=25,
)


def nearest_distances(points: np.ndarray, k: int = 5) -> np.ndarray:
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1] for point in points]
    )


def get_validated_distances(
    neighbours_df, ids: list[int], points: np.ndarray
) -> np.ndarray:
    """Return distances by point and rank, asserting that they are correct and pairs are unique."""
    point_by_id = dict(zip(ids, points))
    rows = sorted(neighbours_df.collect())
    assert len({(row.row_id, row.neighbour_row_id) for row in rows}) == len(rows)
    for row_id, _, neighbour_id, distance in rows:
        assert row_id != neighbour_id
        assert distance == pytest.approx(
            np.linalg.norm(point_by_id[row_id] - point_by_id[neighbour_id]), abs=1e-9
        )
    return np.array([row.distance for row in rows]).reshape(len(ids), -1)


@pytest.fixture(scope="module")
def train(medium):
    rows = sorted(read_rows(medium, "train_set"), key=lambda row: row["row_id"])
    return rows, encode(rows)


@pytest.fixture(scope="module")
def minority(train):
    rows, vectors = train
    return [r["row_id"] for r in rows if r["churn"]], vectors[
        [r["churn"] == 1 for r in rows]
    ]


def test_search_is_exact_with_many_duplicates_and_an_outlier(spark):
    rng = np.random.default_rng(0)
    numbers = rng.normal(size=(360, 2))
    codes = rng.integers(0, [2, 3, 90], (360, 3)) + [0, 2, 5]
    codes[rng.random(codes.shape) < 0.1] = -1
    numbers[:120], codes[:120], numbers[-1, 0] = numbers[0], codes[0], 1e4
    points = np.hstack([numbers, (codes[:, :, None] == np.arange(95)).any(axis=1)])
    df = spark.createDataFrame(
        zip(range(360), numbers.tolist(), codes.tolist()), POINTS_SCHEMA
    )
    actual = get_validated_distances(
        nearest_neighbours(df, 5, SMALL_BLOCK_SEARCH), range(360), points
    )
    assert actual == pytest.approx(nearest_distances(points), abs=1e-9)
    assert not actual[:120].any()


def generate_random_points(size: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    numbers = rng.normal(size=(size, 3))
    codes = rng.integers(0, 2, (size, 8))
    return list(
        zip(range(size), numbers.tolist(), (codes + np.arange(0, 16, 2)).tolist())
    )


def test_points_are_shuffled_once_per_region_not_per_block(spark):
    points = generate_random_points(2048)
    with work_done(spark) as metrics:
        nearest_neighbours(
            spark.createDataFrame(points, POINTS_SCHEMA), 5, SearchConfig(block_rows=64)
        ).count()
    # With two regions, allow six shuffled rows per point: one each for the sort and repartition,
    # one as a candidate, one as a query point, and one for the results from each region.
    assert metrics.shuffled_rows < 6.1 * len(points)


def test_edge_case_neighbours_are_independent_of_region_and_batch_size(spark):
    points = generate_random_points(200)
    duplicate_ids = points[:40] + [(41, *points[42][1:])]
    duplicate_features = [
        (1000 + row_id, *features) for row_id, *features in points[50:90]
    ]
    missing_features = [
        (2000, [np.nan, 0.0, 0.0], points[0][2]),
        (2001, [0.0] * 3, [-1] * 8),
    ]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = points + duplicate_ids + duplicate_features + missing_features
    per_block_config = replace(
        SMALL_BLOCK_SEARCH, blocks_per_region=1, boxes_per_box=128
    )
    assert_same_rows(
        nearest_neighbours(
            small_batch_session.createDataFrame(rows, POINTS_SCHEMA),
            5,
            SMALL_BLOCK_SEARCH,
        ),
        nearest_neighbours(
            spark.createDataFrame(rows, POINTS_SCHEMA), 5, per_block_config
        ),
    )


@pytest.mark.parametrize("search", [nearest_neighbours, approximate_neighbours])
@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_neighbours_when_class_is_smaller_than_k(spark, search, size):
    df = spark.createDataFrame(
        [(i, [float(i)], []) for i in range(size)], POINTS_SCHEMA
    )
    assert search(df, 5).count() == size * (size - 1)


def test_minority_neighbours_are_exact(spark, medium, minority):
    actual = get_validated_distances(
        training.minority_neighbours(spark, medium), *minority
    )
    assert actual == pytest.approx(nearest_distances(minority[1]), abs=1e-9)


def test_approximate_neighbours_have_high_recall(spark, medium, minority):
    actual = get_validated_distances(
        training.minority_neighbours_approx(spark, medium), *minority
    )
    exact = nearest_distances(minority[1])
    assert np.mean(actual <= exact[:, -1:] + 1e-6) >= 0.9
    assert actual.mean() <= 1.05 * exact.mean()


def test_approximate_neighbours_have_high_recall_across_many_blocks(
    spark, medium, train
):
    points_df = encode_table(load(spark, medium, "train_set"), DEFAULTS).rows
    ids = [row["row_id"] for row in train[0]]
    config = SearchConfig(block_rows=len(ids) // 24)
    actual = get_validated_distances(
        approximate_neighbours(points_df, 5, config), ids, train[1]
    )
    exact = nearest_distances(train[1])
    assert np.mean(actual <= exact[:, -1:] + 1e-6) >= 0.9
    assert actual.mean() <= 1.05 * exact.mean()


def test_synthetic_rows_interpolate_between_near_neighbours(
    spark, medium, train, minority
):
    vector_by_id = dict(zip((row["row_id"] for row in train[0]), train[1]))
    radius_by_id = dict(zip(minority[0], nearest_distances(minority[1])[:, -1]))
    rows = collect_rows(training.oversample_minority(spark, medium))
    original_features = {
        row["row_id"]: row["features"] for row in rows if not row["is_synthetic"]
    }
    synthetic = [row for row in rows if row["is_synthetic"]]
    assert (
        2 * sum(row["churn"] for row in rows)
        == len(rows)
        == len(vector_by_id) + len(synthetic)
    )
    assert np.allclose([original_features[row_id] for row_id in vector_by_id], train[1])
    within_radius = []
    for row in synthetic:
        base = vector_by_id[row["row_id"]]
        neighbour = vector_by_id[row["neighbour_row_id"]]
        assert row["neighbour_row_id"] in radius_by_id.keys() - {row["row_id"]}
        within_radius.append(
            np.linalg.norm(neighbour - base) <= radius_by_id[row["row_id"]] + 1e-9
        )
        assert np.allclose(row["features"], base + row["gap"] * (neighbour - base))
    assert np.mean(within_radius) >= 0.98
    gaps = [row["gap"] for row in synthetic]
    base_counts = Counter(row["row_id"] for row in synthetic)
    assert abs(np.mean(gaps) - 0.5) < 5 * np.sqrt(1 / 12 / len(gaps))
    assert (
        max(base_counts.values()) - min(base_counts[row_id] for row_id in radius_by_id)
        <= 1
    )


def test_oversampling_is_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id AS row_id",
        "int(id % 3 > 0) AS churn",
        "array(id % 40 / 10, id % 7 / 1) AS numbers",
    )
    df = df.selectExpr("*", "array(int(2 + row_id % 2)) AS codes")
    baseline_df, repartitioned_df = (
        oversample(input_df, {0: 1667, 1: 3333}, DataSettings())
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(baseline_df, repartitioned_df)


def test_single_minority_row_is_not_oversampled(spark):
    labels_df = spark.range(4).selectExpr("id AS row_id", "int(id = 0) AS churn")
    df = labels_df.selectExpr("*", "array(1D) AS numbers", "array(1) AS codes")
    assert oversample(df, {0: 3, 1: 1}, DataSettings()).count() == 4
    assert minority_label({0: 2, 1: 2}) == 1
