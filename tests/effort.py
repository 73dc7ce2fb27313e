"""Collect Spark job and shuffle metrics for a block of code."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    shuffled_rows: int = 0


@contextmanager
def effort_of(spark: SparkSession):
    """Yield an `ExecutionMetrics` that is populated when the block completes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    stages = list(map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_stage_ids))
    metrics.jobs = len(job_ids)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
