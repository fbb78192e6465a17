"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way in every session."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {entry.getPath().getName() for entry in fs.listStatus(hadoop_path)}


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to an unused path with a single rename, to avoid partial reads."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = join(parent, f"{purpose}-{uuid.uuid4().hex}")
        make_folder(spark, self.path)
        self._file_system, self._own_folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.deleteOnExit(self._own_folder)

    def remove(self) -> None:
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)
