"""Concurrent submission of independent Spark jobs, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run the jobs concurrently, wait for all to finish, then raise the first failure in submission order, if any.

    The threads inherit the caller's job group and tags, so cancellation propagates to their Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
