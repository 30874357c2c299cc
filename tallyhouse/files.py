"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, target = _get_fs_and_path(spark, path)
    return file_system.exists(target)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    file_system, target = _get_fs_and_path(spark, path)
    return file_system.makeQualified(target).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    file_system, target = _get_fs_and_path(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, target = _get_fs_and_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(path)


def contains_only_spark_output(
    spark: SparkSession, folder: str, extension: str
) -> bool:
    """Return whether ``folder`` is missing or contains only Spark output in the given format."""
    file_system, target = _get_fs_and_path(spark, folder)
    if not file_system.exists(target):
        return True
    output_glob = target.suffix(
        f"/{{part-*.{extension},.part-*.crc,_SUCCESS,._SUCCESS.crc,_temporary}}"
    )
    return len(file_system.listStatus(target)) == len(
        file_system.globStatus(output_glob)
    )


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on JVM exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
        self._file_system, self._folder = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)
