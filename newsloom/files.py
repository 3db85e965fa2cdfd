"""Small-file I/O on any file system that Spark supports (local, HDFS, object stores)."""

import re
from typing import NamedTuple

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """File count and total size in bytes of a file or directory."""

    n_files: int
    n_bytes: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a Spark path to an Arrow file system and path, for tasks that do their own file I/O."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a new file. Fails instead of overwriting if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the count and total size of the files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())
