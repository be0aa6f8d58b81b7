"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class ManagedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._spark = spark

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only a ``subpath`` that this run wrote into it."""
        fs, path = _get_fs_and_path(self._spark, f"{self.path}/{subpath}")
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, path = _get_fs_and_path(self._spark, self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path with its scheme, because the catalog would resolve a relative path differently."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def _get_fs_and_path(spark: SparkSession, folder: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
