"""Input and shuffle row metrics for the Spark jobs run by a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class RowCounts:
    """Input and shuffle-write row counts, summed over all stages."""

    read_rows: int = 0
    shuffled_rows: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[RowCounts]:
    """Track row counts for jobs started in the `with` block. The counts are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = RowCounts()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        counts.read_rows += stage.inputRecords()
        counts.shuffled_rows += stage.shuffleWriteRecords()
