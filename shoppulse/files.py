"""Helpers for directories and small marker files on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    file_system, path = locate(
        spark, re.sub(r"[][*?{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
    return sorted("/".join(location.split("/")[-depth:]) for location in matches)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a directory exists at ``location``."""
    file_system, path = locate(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, path = locate(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, file: str, text: str, overwrite: bool = False
) -> None:
    """Write a small file. Fails if it exists, unless ``overwrite`` is set."""
    file_system, path = locate(spark, file)
    stream = file_system.create(path, overwrite)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, file: str, target: str) -> None:
    """Rename a file so that its contents appear at ``target`` atomically."""
    file_system, path = locate(spark, file)
    if not file_system.rename(path, locate(spark, target)[1]):
        raise OSError(f"could not rename {file} to {target}")


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
