"""Helpers for creating a Spark session and sharing it between independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    These settings do not affect results, so the jobs also work with any other session.
    """
    conf = SparkConf().setAppName("stocklane")
    # Recording the Python call site of every column expression triples the time to build a plan.
    conf.set("spark.python.sql.dataFrameDebugging.enabled", "false")
    # Splitting skewed join partitions is worth a possible extra shuffle.
    conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    # A refresh generates several hundred classes, many of them more than once.
    conf.set("spark.sql.codegen.cache.maxEntries", "1000")
    conf.set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    conf.setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results keyed by job name. If a job fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
