"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 2) -> Iterator[None]:
    """Unregister all shuffle output during one job in ``every`` to force stage retries.

    Fails if no stage was retried, since the block then never exercised recovery.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    affected_job_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if (
                job_ids := {
                    job for job in status_tracker.getActiveJobsIds() if job % every == 0
                }
                - affected_job_ids
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.update(job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    jobs = filter(None, map(status_tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(stage.currentAttemptId for stage in stages), "no stage had to run again"
