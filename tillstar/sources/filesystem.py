"""File operations missing from the DataFrame API, for any Hadoop file system available to the session."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if the path is not a directory."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def uses_custom_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether the path is local and `fs.file.impl` overrides Hadoop's default implementation."""
    has_custom_impl = spark._jsc.hadoopConfiguration().get("fs.file.impl") is not None
    return has_custom_impl and qualify_path(spark, path).startswith("file:")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryDirectory:
    """A new, uniquely named directory that is deleted on application exit, or earlier by calling `remove`."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = f"{parent.rstrip('/')}/{name}-{uuid4().hex}"
        self._file_system, self._created = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
