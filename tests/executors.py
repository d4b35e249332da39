"""Simulate executor loss in a local session by dropping shuffle output."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import SparkSession

from cartilha.sources.files import unique_name

SECONDS_BETWEEN_LOSSES = 0.15


def run_with_shuffle_loss[T](
    spark: SparkSession, job: Callable[[], T], min_retried_stages: int = 1
) -> T:
    """Return the job's result, dropping shuffle output until enough stages have been retried."""
    sc, job_group = spark.sparkContext, unique_name()
    output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    retried_stage_ids, finished_job_ids = set(), set()

    def run_job() -> T:
        sc.setJobGroup(job_group, "loses its shuffle output")
        return job()

    def has_enough_retries() -> bool:
        for job_id in (
            set(status_tracker.getJobIdsForGroup(job_group)) - finished_job_ids
        ):
            job_info = status_tracker.getJobInfo(job_id)
            stages = filter(None, map(status_tracker.getStageInfo, job_info.stageIds))
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId > 0
            )
            if job_info.status != "RUNNING":
                finished_job_ids.add(job_id)
        return len(retried_stage_ids) >= min_retried_stages

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job)
        while (
            wait([future], SECONDS_BETWEEN_LOSSES).not_done and not has_enough_retries()
        ):
            output_tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))
    result = future.result()
    assert has_enough_retries(), "No stage had to be run again"
    return result
