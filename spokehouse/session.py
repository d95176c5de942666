"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key from AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Sketches are grouped by station and quarter, or by day. By default, Spark falls back to sort-based
    # aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Avoid the pre-write sort in tasks that write only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state has one row per rider, bike or rental, so it may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh runs many short queries: cache their generated code and skip capturing each column's Python call site.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These queries fill the default JVM code cache within a minute, and execution stalls while it is flushed.
    "spark.driver.defaultJavaOptions": "-XX:ReservedCodeCacheSize=1g",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "spokehouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; master and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already explicitly configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def local_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use one shuffle partition per core in local mode, unless the count is explicitly configured."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {SHUFFLE_PARTITIONS: num_cores} if is_local(spark) else {}
    )


def concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    A small table cannot saturate a cluster, so loading it alongside the others hides its latency.
    All jobs finish before the first exception is raised.
    """
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[K], job: Callable[[K], T]
) -> dict[K, T]:
    """Run one job per item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            concurrently(spark, (partial(job, item) for item in items)),
            strict=True,
        )
    )
