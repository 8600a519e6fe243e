"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables and job outputs go to the folder the cluster names in
``spark.checkpoint.dir``. Only a local session with no such setting gets a
private temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.util import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="askroute-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder for one output of one run."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used before a result is reused by several jobs (model folds, streaming
    batches), so that a lost executor costs a re-read rather than a recompute
    of the whole plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Cache a DataFrame reused by several fits; spills to disk instead of failing."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


T = TypeVar("T")

# Model fits run at most this many at a time by default. Each concurrent fit
# caches its own training rows (memory first, spilling to disk).
DEFAULT_FIT_PARALLELISM = 4


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], T]], parallelism: int = DEFAULT_FIT_PARALLELISM
) -> list[T]:
    """Run independent driver-side calls that each launch Spark jobs, ``parallelism`` at a time.

    Spark schedules the jobs of all running calls together, so several small
    fits share the cluster instead of queueing one after another (as Spark ML's
    ``CrossValidator(parallelism=...)`` does). Results keep the order of ``tasks``.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    wrap = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(wrap(task)) for task in tasks]
        return [f.result() for f in futures]
