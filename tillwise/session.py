"""Spark session helpers and the configuration that the jobs rely on."""

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark only optimizes a skewed join when that adds no extra shuffle. Many reports aggregate
    # on the join key next, so the optimization has to be forced.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE split and coalesce the partitions of cached results as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Spark sizes partitions by compressed bytes, but the shop's narrow rows take up to 70x more memory
# in a task's hash tables and sorts. The default sizes would require gigabytes per task.
_NARROW_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

STORED_BYTES_PER_PARTITION = 4 * 2**20

_MAX_FITTED_PARTITIONS = 100_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Distinguishes a partition count auto-tuned for an earlier store from one set by the user.
_FITTED_PARTITIONS = "tillwise.fittedPartitions"

# In local mode opening a file is cheap, and Spark's default minimum sizes leave cores idle.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The multi-report jobs generate far more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tillwise")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    enable_adaptive_execution(spark)
    fit_partitions_to_cores(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def enable_adaptive_execution(spark: SparkSession) -> None:
    """Enable AQE and skew join optimization, without overriding user settings."""
    apply_defaults(
        spark, _ADAPTIVE_SETTINGS | (_LOCAL_SETTINGS if is_local(spark) else {})
    )


def fit_partitions_to_cores(spark: SparkSession) -> None:
    """In local mode, default to one shuffle partition per core."""
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        apply_defaults(spark, {"spark.sql.shuffle.partitions": str(cores)})


def fit_partitions_to_store(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the partition count with the store's size, without overriding user settings.

    AQE coalesces small shuffle partitions but does not split large ones, so the initial partition
    count has to grow with the store. It is never lowered.
    """
    apply_defaults(spark, _NARROW_ROW_SETTINGS)
    current = spark.conf.get(_INITIAL_PARTITIONS, None)
    if current not in (None, spark.conf.get(_FITTED_PARTITIONS, None)):
        return
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = max(
        default, min(stored_bytes // STORED_BYTES_PER_PARTITION, _MAX_FITTED_PARTITIONS)
    )
    if target > int(current or default):
        for key in (_FITTED_PARTITIONS, _INITIAL_PARTITIONS):
            spark.conf.set(key, str(target))


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def fork(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of the configuration and its own temp views."""
    forked = spark.newSession()
    inherited = forked.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited.get(key) != value:
            forked.conf.set(key, value)
    return forked


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(contextvars.copy_context().run),
                action,
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
