"""Tests for running totals, row indexing and salted joins, including skewed keys."""

from itertools import accumulate

import pytest

from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import with_row_index, running_totals


@pytest.mark.parametrize("cuts", [None, [], [-3.0, 10.0, 10.5, 1e9]])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts):
    groups = {"hot": range(-20, 300), None: range(0, 40, 7), "single": [10]}
    rows = [
        (key, float(value), value % 5)
        for key, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(rows, "key string, value double, n long")
    actual = (
        running_totals(df, ["key"], "value", ["n"], cuts).orderBy("value").collect()
    )
    for key, values in groups.items():
        group_rows = [row for row in actual if row.key == key]
        expected_totals = list(accumulate(value % 5 for value in values))
        assert [row.n_through for row in group_rows] == expected_totals
        assert [row.value_before for row in group_rows] == [None, *values[:-1]]
        assert {row.n_total for row in group_rows} == {expected_totals[-1]}


def test_row_index_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df, row_count = with_row_index(
        session.range(1000).selectExpr("string(id) AS text"), ["text"]
    )
    assert row_count == 1000
    assert sorted(df.collect()) == list(zip(sorted(map(str, range(1000))), range(1000)))


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).selectExpr("id", "if(id < 8000, 0, id) AS key")
    lookup_df = session.range(8500).selectExpr("id AS key", "id + 1 AS found")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"])
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 8000 / 2
