"""Spark session setup and helpers for shared scratch space and parallelism."""

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16
UNIX_SOCKETS_SETTING = "spark.python.unix.domain.socket.enabled"


def build_session(
    app_name: str = "spindlewatch", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the defaults the jobs are tuned for, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=with_defaults(settings or {}))
        .getOrCreate()
    )


def with_defaults(settings: dict[str, str]) -> dict[str, str]:
    """Merge the default Spark configuration with ``settings``, which take precedence."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Let Spark delete this session's checkpoints once they are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a Python call site for every expression slows down building wide projections.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    # TCP adds about 40 ms to each short Python job, and training runs thousands in sequence. Clusters must opt in
    # to Unix domain sockets, because container directories can exceed the socket path length limit.
    if os.name == "posix" and _is_local(settings.get("spark.master", "")):
        defaults[UNIX_SOCKETS_SETTING] = "true"
    return defaults | settings


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="spindlewatch-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory so that the result survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def cache_uncompressed(rdd: RDD) -> RDD:
    """Cache ``rdd`` uncompressed. ``RDD.cache`` would compress it, requiring decompression on every pass."""
    return rdd.persist(
        StorageLevel(useDisk=False, useMemory=True, useOffHeap=False, deserialized=True)
    )


def task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the number of tasks for ``row_count`` rows: one per core, subject to the rows-per-task bounds."""
    usable_cores = min(spark.sparkContext.defaultParallelism, row_count // min_rows)
    return max(1, usable_cores, math.ceil(row_count / max_rows))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to one partition per core to parallelize expensive per-row work.

    A DataFrame that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions, up to ``max_workers`` at a time, and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
