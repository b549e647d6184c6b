"""Hadoop file system helpers for operations missing from Spark's API. They work on any storage Spark can read."""

import uuid

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, since the catalog and readers resolve relative paths differently."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a folder, raising ``OSError`` if ``target`` already exists or the rename fails."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if path_exists(spark, target) or not file_system.rename(
        hadoop_path, _resolve_filesystem(spark, target)[1]
    ):
        raise OSError(f"Could not rename {path} to {target}.")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = absolute_path(spark, f"{parent}/skyledger-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_filesystem(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
