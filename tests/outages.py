"""Simulate executor loss in a local Spark session by dropping shuffle outputs and cached blocks."""

from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tests.support import to_multiset

_POLL_SECONDS = 0.002
_MAX_RUNS = 20


def assert_survives_outages(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> None:
    """Assert that a query returns the same rows when shuffle outputs and caches are lost mid-job.

    An outage may be injected too late to have an effect, so rerun until Spark retries a stage.
    """
    expected = to_multiset(query())
    for _ in range(_MAX_RUNS):
        actual, stage_retried = _run_with_outages(spark.sparkContext, query)
        assert (
            actual == expected
        ), f"lost {expected - actual}, gained {actual - expected}"
        if stage_retried:
            return
    raise AssertionError("No outage made Spark repeat a stage.")


def _run_with_outages(
    sc: SparkContext, query: Callable[[], DataFrame]
) -> tuple[Counter, bool]:
    """Inject at most one outage per job; return the query's rows and whether a stage was retried."""
    tracker = sc.statusTracker()
    finished = Event()
    affected_job_ids = set()

    def inject_outages() -> None:
        while not finished.wait(_POLL_SECONDS):
            if (
                active_job_ids := tracker.getActiveJobsIds()
            ) and affected_job_ids.isdisjoint(active_job_ids):
                affected_job_ids.update(active_job_ids)
                _drop_executor_data(sc)

    with ThreadPoolExecutor(1) as pool:
        outage_future = pool.submit(inject_outages)
        try:
            rows = to_multiset(query())
        finally:
            finished.set()
        outage_future.result()
    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return rows, any(stage.currentAttemptId > 0 for stage in stages)


def _drop_executor_data(sc: SparkContext) -> None:
    scala_sc = sc._jsc.sc()
    block_manager = scala_sc.env().blockManager()
    scala_sc.dagScheduler().workerRemoved(
        "worker", block_manager.blockManagerId().host(), "Lost in a test"
    )
    for rdd_id in sc._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, False)
