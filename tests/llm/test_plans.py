"""Tests for the physical plans that each query runs, including those upstream of checkpoints."""

import re

import pytest

from holdfast.llm import queries
from tests.llm.corpus import physical_plan


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.source_mix, queries.rule_verdicts]
)
def test_sql_operators_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small, monkeypatch, query
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    plans.append(physical_plan(query(spark, small)))
    assert len(plans) > 1
    forbidden_pattern = "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition"
    assert not re.findall(forbidden_pattern, "".join(plans))
