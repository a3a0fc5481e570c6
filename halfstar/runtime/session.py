"""Spark session setup and configuration accessors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
TASK_ROWS_SETTING = "spark.halfstar.taskRows"
DEFAULT_TASK_ROWS = 1 << 20
# Limits per packed block: the rating count, and the rating count times the length of the vectors sent to the block.
MAX_BLOCK_ROWS = 5 << 20
MAX_BLOCK_VALUES = 24 * MAX_BLOCK_ROWS
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Clean up checkpoints from completed iterations while the application is still running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study generates code for several hundred distinct stages, many of which are reused across model fits.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Concurrent writers let a task write to two output partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The executor and its Python worker each hold an Arrow batch off-heap, and the default is large for long strings.
    ARROW_BATCH_SETTING: str(2 << 20),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session.

    The change is visible to other threads, so use this only for settings that are safe to change while a query runs.
    """
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local sessions fall back
    to a temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="halfstar-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of ratings for a task to hold in memory at once."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_rows_per_block(spark: SparkSession, vector_length: int) -> int:
    """Return the target number of ratings per packed block. A configured per-task row limit takes precedence."""
    default_rows = min(
        max(MAX_BLOCK_VALUES // vector_length, DEFAULT_TASK_ROWS), MAX_BLOCK_ROWS
    )
    return int(spark.conf.get(TASK_ROWS_SETTING, str(default_rows)))


def get_required_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count needed for ``n_rows`` ratings, or None if the shuffle partition count is enough."""
    n_partitions = -(-n_rows // get_rows_per_task(spark))
    return n_partitions if n_partitions > get_shuffle_partitions(spark) else None


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve executor core utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
