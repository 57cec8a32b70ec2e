"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickerloom.files import ManagedDirectory

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Parquet options that cap row group size, and therefore reader batch size, even for large rows.
SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, use a temporary one in local mode and raise on a cluster.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active ``scratch_scope``, or else the shared directory."""
    return f"{_current_scratch_scope.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a scratch directory that is deleted on exit.

    Intended for jobs that write all their output. DataFrames created inside the block must not be
    used after it exits.
    """
    scratch_dir = ManagedDirectory(spark, get_shared_dir(spark), "scratch")
    token = _current_scratch_scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        scratch_dir.remove()


def materialize(
    df: DataFrame, prefix: str = "step", long_rows: bool = False
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, Parquet allows
    downstream column pruning and gives the planner accurate sizes for choosing a join strategy.
    Set ``long_rows`` for rows of hundreds of kilobytes, so readers do not load thousands per batch.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**(SMALL_ROW_GROUPS if long_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
