"""Helpers for creating Spark sessions, running actions concurrently and broadcasting values."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# These settings only tune performance; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rankings compress so well that the default of 1 MB would put 100,000 rows in one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs and micro-batches repeat the same few dozen stages, overflowing the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Use RocksDB because the feed audit keeps every line ID in state, which would eventually exhaust the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tariffmatch").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    If several fail, raise the exception from the one listed first in ``actions``.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_classes(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size using cloudpickle, so its classes need not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
