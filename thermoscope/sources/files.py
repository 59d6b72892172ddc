"""Hadoop file system helpers for operations that Spark's readers do not provide."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the folder and its parents if the path does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    file_system, path = resolve(spark, location)
    file_system.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, which must not already exist."""
    file_system, path = resolve(spark, source)
    if exists(spark, target) or not file_system.rename(path, resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def set_modification_time(spark: SparkSession, location: str, epoch_ms: int) -> None:
    """Set a file's modification time. Object stores ignore this."""
    file_system, path = resolve(spark, location)
    file_system.setTimes(path, epoch_ms, -1)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def find_data_file(spark: SparkSession, location: str) -> str | None:
    """Search the folder recursively and return the name of a file Spark would read, or None."""
    file_system, path = resolve(spark, location)
    for status in file_system.listStatus(path) if file_system.exists(path) else []:
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            if data_file := (
                name if status.isFile() else find_data_file(spark, f"{location}/{name}")
            ):
                return data_file
    return None


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified path, including its scheme."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def to_stream_path(spark: SparkSession, location: str) -> str:
    """Return a path for the file stream source, which accepts a single file only as a glob."""
    file_system, path = resolve(spark, location)
    if file_system.isFile(path):
        return re.sub(r"([^/]+)$", r"{\1}", location)
    return location


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for the location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
