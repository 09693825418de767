"""Collect shuffle write metrics for the Spark jobs run in a block of code."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

_JOB_GROUP = "spark.jobGroup.id"


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0


@contextmanager
def counting_shuffles(spark):
    """Yield shuffle write totals for the block's jobs. They are populated when the block exits."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty(_JOB_GROUP, group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(_JOB_GROUP, None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    assert jobs
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows += stage_data.shuffleWriteRecords()
        metrics.bytes += stage_data.shuffleWriteBytes()
