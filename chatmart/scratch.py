"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is kept there survives the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chatmart.files import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = TemporaryFolder(
            spark, f"file:{tempfile.gettempdir()}", "chatmart"
        ).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage, removed when the scope or application ends."""
    temp_dir = TemporaryFolder(spark, get_shared_dir(spark), purpose)
    if (scope := _scope.get()) is not None:
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove this scope's scratch directories on exit, so long-running streams don't fill the disk."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, for reuse or a stable result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet: slower to write than `checkpoint`, but cheaper to reuse.

    Reads benefit from column pruning, and the planner sees the actual size instead of an estimate
    that compounds with every pass of an iterative job.
    """
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "stage"))


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build`, then remove the intermediate scratch directories it created."""
    path = create_scratch_dir(spark, "result")
    with scratch_scope():
        return _write_and_read(build(), path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
