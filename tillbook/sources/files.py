"""Small-file operations on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Paths named and created by this process. Deletion is restricted to these and their contents.
_created_paths: set[str] = set()


class StorageUsage(NamedTuple):
    """File count and total size in bytes under a path."""

    files: int
    bytes: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match a glob pattern, in sorted order."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def get_last_name(spark: SparkSession, folder: str, pattern: str = "*") -> str | None:
    """Return the last matching name in sorted order, or None, without a JVM call per entry."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None


def get_storage_usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the number and total size of the files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def register_created_path(path: str) -> None:
    """Record that this process has just created ``path``."""
    _created_paths.add(path)


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` only if this process created it or an ancestor. Return True if deleted."""
    parts = path.split("/")
    for depth in range(len(parts), 0, -1):
        if "/".join(parts[:depth]) in _created_paths and ".." not in parts[depth:]:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            _created_paths.discard(path)
            return fs.delete(hadoop_path, True)
    return False


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another job")
    register_created_path(path)


def publish_file(spark: SparkSession, staged_path: str, path: str) -> None:
    """Rename a staged file to its final ``path``, overwriting any existing file."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fs, source = _get_filesystem_and_path(spark, staged_path)
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    target = hadoop.Path(path)
    fs.mkdirs(target.getParent())
    hadoop.FileUtil.rename(fs, source, target, options)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` and delete it on exit."""
    path = f"{parent}/staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []
