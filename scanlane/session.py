"""Spark session setup and execution helpers. The settings tune performance and do not affect results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

T = TypeVar("T")

# Spark's default minimum split size for a scan task, and the smallest input worth its own parsing task.
_SCAN_TASK_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 256 * 2**10

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Every micro-batch runs the same plans; these two settings let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression slows down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These rows compress so well that a megabyte of shuffle data already makes a long-running task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("scanlane").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the defaults that are not already set on the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Spark assigns megabytes of Parquet to a single task, however long they take to parse. An input
    whose scan already gives over half the target parallelism is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    scan_tasks = size_bytes // _SCAN_TASK_BYTES + 1
    return (
        df.repartition(target_partitions) if target_partitions >= 2 * scan_tasks else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_with_metrics(
    df: DataFrame, metrics: Sequence[str], action: Callable[[DataFrame], object]
) -> dict:
    """Run an action that reads `df` once, and return named SQL aggregates observed in the same pass."""
    observation = Observation()
    action(df.observe(observation, *map(expr, metrics)))
    return observation.get
