"""Spark session configuration and helpers for shipping Python code to executors."""

import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_IGNORE_LOCALITY_KEY = "spark.sql.sources.ignoreDataLocality"


def session_builder() -> SparkSession.Builder:
    """Return a builder with recommended settings, none of which affect query results."""
    return (
        SparkSession.builder.appName("tallymart")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Store streaming state in RocksDB instead of on the heap; applies only to new checkpoints."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER)
    spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"
    )


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism to avoid launching one task per file or directory."""
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)


def full_shuffle_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prevent AQE from coalescing a small shuffle into a single partition."""
    return _temporary_conf(spark, {_MIN_PARTITION_SIZE_KEY: "1k"})


def small_file_read_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for reading many small files.

    Each task reads up to about 1,000 files instead of 32. File listing uses one task per core
    instead of one per directory and skips block location lookups.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    return _temporary_conf(
        spark,
        {
            _OPEN_COST_KEY: "128k",
            _IGNORE_LOCALITY_KEY: "true",
            _LISTING_PARALLELISM_KEY: parallelism,
        },
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def runs_on_executors(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
