"""Spark session defaults and session helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs and micro-batches repeat their plans. These two let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Snapshots are highly redundant, so records are far smaller on disk or in a shuffle than in memory
# during a sort or aggregation. Spark's defaults, 128 MB and 64 MB, would need gigabytes per task.
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_TASK_SIZE_DEFAULTS = {
    _SPLIT_SIZE_KEY: "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Target on-disk bytes per task, with the partition count capped to keep shuffles efficient.
STORED_BYTES_PER_TASK = 2**23
_MAX_PARTITIONS = 2**14
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class MissingConfigError(ValueError):
    """Raised when a job is started without its required settings."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("playledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def limit_task_sizes(spark: SparkSession, stored_bytes: int = 0) -> None:
    """Configure the session to scale task count rather than task size, preserving user settings.

    Adaptive execution coalesces an aggregation's small partitions but never splits its large ones,
    so shuffles start with enough partitions for a table of ``stored_bytes``. A session with a
    custom split size reads the table with that many tasks too.
    """
    for key, size in _TASK_SIZE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    num_tasks = min(stored_bytes // STORED_BYTES_PER_TASK, _MAX_PARTITIONS)
    if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        _increase_partition_count(spark, _INITIAL_PARTITIONS_KEY, num_tasks)
    has_custom_split_size = (
        spark.conf.get(_SPLIT_SIZE_KEY) != _TASK_SIZE_DEFAULTS[_SPLIT_SIZE_KEY]
    )
    if has_custom_split_size and num_tasks > spark.sparkContext.defaultParallelism:
        _increase_partition_count(spark, _MIN_PARTITIONS_KEY, num_tasks)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any keys that are not already set on the session."""
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``action`` to a few independent items concurrently to avoid idle cores between jobs."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run a few independent steps with :func:`map_concurrently` and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)


def require(**settings: object) -> None:
    """Raise if any setting is missing or blank. The error includes names only, never values."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or (isinstance(value, str) and not value.strip())
    ]
    if missing:
        raise MissingConfigError(f"missing settings: {', '.join(missing)}")


def _increase_partition_count(spark: SparkSession, key: str, count: int) -> None:
    """Increase a setting to ``count``, unless its current value was set outside this function."""
    marker_key = f"spark.playledger.raised.{key}"
    current = spark.conf.get(key, None)
    if current is None or (
        current == spark.conf.get(marker_key, None) and int(current) < count
    ):
        spark.conf.set(key, count)
        spark.conf.set(marker_key, count)
