"""Simulate executor loss in a local session by dropping shuffle output and cached blocks."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MAX_ATTEMPTS = 10


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached partitions, as if their executors had been lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_with_executor_loss(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> pa.Table:
    """The result of a run in which losses made Spark repeat a stage. A run that they all missed is done again."""
    tracker = spark.sparkContext.statusTracker()
    for _ in range(_MAX_ATTEMPTS):
        with _inject_loss_per_job(spark) as job_ids:
            result = build_df().toArrow()
        stage_ids = (
            stage_id
            for job in filter(None, map(tracker.getJobInfo, job_ids))
            for stage_id in job.stageIds
        )
        if any(
            stage.currentAttemptId
            for stage in filter(None, map(tracker.getStageInfo, stage_ids))
        ):
            return result
    raise AssertionError("no loss made Spark repeat a stage")


@contextmanager
def _inject_loss_per_job(spark: SparkSession) -> Iterator[set[int]]:
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    seen_job_ids = set()

    def poll_jobs() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                simulate_executor_loss(spark)

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_jobs)
        try:
            yield seen_job_ids
        finally:
            stop_event.set()
        poll_future.result()
