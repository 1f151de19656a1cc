"""Spark session setup, configuration and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS_KEY = "spark.matinee.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

STATE_PARTITIONS_KEY = "spark.matinee.statePartitions"
ROWS_PER_STATE_PARTITION = 2_000_000

# Without this, AQE skips skew join optimization if a later step can reuse the join's partitioning.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# These settings do not affect results. They clean up unused checkpoints, allow shuffled hash joins
# when one side is small enough, and reduce the planning and codegen overhead of many short jobs.
SESSION_DEFAULTS = {
    **SKEW_JOIN_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Use `prepare_session` for external sessions."""
    builder = SparkSession.builder.appName("matinee")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_session(
    spark: SparkSession, settings: Mapping[str, str] = SKEW_JOIN_SETTINGS
) -> None:
    """Apply the settings the jobs rely on to an existing session, keeping any values already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key (e.g. user or movie) before it is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def get_state_partition_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the configured number of streaming state partitions.

    Defaults to enough partitions for `row_count` rows, with at least one per core.
    """
    default = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_STATE_PARTITION),
    )
    return int(spark.conf.get(STATE_PARTITIONS_KEY, str(default)))


def task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the number of tasks needed to process at most `max_rows` rows each.

    Rounds up towards a multiple of the core count, as long as each task still gets `min_rows` rows.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, math.ceil(row_count / max_rows))
    return max(
        min_tasks, min(math.ceil(min_tasks / cores) * cores, row_count // min_rows)
    )


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort or hash `row_count` narrow rows in memory."""
    return task_count(spark, row_count, min_rows=20_000, max_rows=500_000)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a `with` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files of DataFrames created in this block as soon as their action completes.

    Otherwise the files remain until JVM garbage collection triggers their cleanup.
    """
    return session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 5,
) -> list[Result]:
    """Run `action` on each item in a thread pool, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
