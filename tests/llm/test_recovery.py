"""Test that results are unchanged when shuffle output is lost, as on executor failure."""

import corpus_pipeline
from tests.comparing import assert_same_rows


def drop_half_shuffle_outputs(df):
    """Run the shuffles for `df`, unregister every other map output and return the number lost."""
    sc = df.sparkSession.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    server_id = sc.env().blockManager().shuffleServerId()
    first_id = sc.newShuffleId()
    df._jdf.queryExecution().toRdd()
    shuffles = filter(tracker.containsShuffle, range(first_id, sc.newShuffleId()))
    task_counts = {
        shuffle: tracker.getNumAvailableOutputs(shuffle) for shuffle in shuffles
    }
    lost = [
        (shuffle, task)
        for shuffle, count in task_counts.items()
        for task in range(0, count, 2)
    ]
    for shuffle, task in lost:
        tracker.unregisterMapOutput(shuffle, task, server_id)
    return len(lost)


def test_stage_outputs_are_unchanged_after_task_retries(spark, small, out, monkeypatch):
    expected = corpus_pipeline.run_stages(spark, small, f"{out}/steady")
    lost_counts = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_after_shuffle_loss(df):
        lost_counts.append(drop_half_shuffle_outputs(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_after_shuffle_loss)
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual = corpus_pipeline.run_stages(shuffle_session, small, f"{out}/shaken")
    assert sum(lost_counts) > 100
    for stage, path in expected.items():
        assert_same_rows(spark.read.parquet(actual[stage]), spark.read.parquet(path))
