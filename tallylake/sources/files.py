"""Helpers for small text files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def has_csv_files(spark: SparkSession, location: str) -> bool:
    """Check whether `location` is a `.csv` file or a directory containing one at any depth."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_iterator = file_system.listFiles(path, True)
    while file_iterator.hasNext():
        if file_iterator.next().getPath().getName().lower().endswith(".csv"):
            return True
    return False


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(
    spark: SparkSession, location: str, text: str, draft_folder: str
) -> None:
    """Create a file atomically by renaming a staging file. `location` must not already exist."""
    staging_file = f"{draft_folder}/_draft-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, staging_file)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_file, location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting an existing target."""
    file_system, path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], path
    ):
        raise FileExistsError(f"{target} was created by another writer")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
