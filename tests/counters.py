"""Collect Spark input and shuffle metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def counted(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with ``rows_read`` and ``rows_shuffled`` on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    row_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Ignore stages missing from the status store: Spark evicts skipped stages first, and they ran no tasks.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            rows_read=metrics.inputRecords(),
            rows_shuffled=metrics.shuffleWriteRecords(),
        )
