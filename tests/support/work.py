"""Collect Spark stage metrics for a block of code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with `tasks`, `shuffled_rows` and `written_rows` when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        job_stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for job_stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = (
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            if tracker.getStageInfo(stage_id)
            else None
        )
        if stage:
            row_counts = {
                "shuffled_rows": stage.shuffleWriteRecords(),
                "written_rows": stage.outputRecords(),
            }
            metrics.update(row_counts, tasks=stage.numCompleteTasks())
