"""Spark session configuration and helpers for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates hundreds of classes. These two settings let later jobs and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Local mode only; on a cluster, pass such options to spark-submit. Batch workloads run faster with the parallel GC.
# Codegen keeps the optimising JIT compiler busy, so methods queued for it should not run with full profiling in the
# meantime. A small page size avoids zeroing 64 MB of memory for every small sort.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m "
        "-XX:Tier3DelayOn=1 -XX:Tier3DelayOff=0"
    ),
    "spark.buffer.pageSize": "4m",
}

MAX_CONCURRENT_ACTIONS = 8


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with the recommended settings, overridden by ``settings``."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("almoner").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits a Spark action asynchronously. On exit, wait for all actions to finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilisation."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
