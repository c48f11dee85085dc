"""Spark session defaults and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Key = TypeVar("Key")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow per-key Parquet predicate pushdown for a few thousand micro-batch keys instead of a few hundred.
    "spark.sql.parquet.pushdown.inFilterThreshold": "128",
    # Keep streaming state off-heap and checkpoint only the changes from each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # MLlib shuffles tree statistics as objects, which is slow with Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Jobs plan dozens of queries, generating more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, using defaults for options not set by ``settings`` or the cluster.

    Results do not depend on these defaults or on the time zone.
    """
    overrides = {**({"spark.master": master} if master else {}), **(settings or {})}
    # Settings from spark-submit and spark-defaults.conf are only available once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    cluster_settings = dict(SparkConf().getAll())
    return SparkSession.builder.config(
        map=DEFAULT_SETTINGS | cluster_settings | overrides
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]], max_threads: int = 8
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle.

    Tasks inherit the caller's job group. The first failure is re-raised, and tasks not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(max_threads)
    try:
        futures = {
            key: pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
