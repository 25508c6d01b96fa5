"""Tests for table commits, the checkpoint directory, and limits on rows collected to the driver."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from holdfast.errors import HoldfastError, SizeLimitExceeded
from holdfast.sources import commits
from holdfast.sources.scratch import ensure_checkpoint_dir
from holdfast.sources.tables import collect_bounded


def test_incomplete_commit_is_ignored_then_overwritten(spark, out):
    table = commits.AppendTable(spark, out)
    table.commit(spark.range(2))
    table.commit(spark.range(50))
    Path(out, "commit-000000000001", "_SUCCESS").unlink()
    assert table.read().count() == 2
    table.commit(spark.range(3))
    assert table.numbers() == [0, 1] and table.read().count() == 5


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, out, monkeypatch):
    monkeypatch.setattr(commits, "COMMITS_BETWEEN_COMPACTIONS", 2)
    table = commits.UpsertTable(spark, out, ["key"])
    expected = {}
    for updates in ({"a": 1, None: 1}, {"b": 2}, {"a": 3}, {None: 4}):
        table.upsert(spark.createDataFrame(updates.items(), "key string, value int"))
        expected |= updates
        assert dict(table.read().collect()) == expected


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        ensure_checkpoint_dir(mock_cluster_session("hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_cluster_session(None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(SizeLimitExceeded, match="more than 5 ids"):
        collect_bounded(spark.range(6), 5, "ids")
