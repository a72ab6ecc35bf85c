"""Helpers for small metadata files on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, so it refers to the same location on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_tail(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        stream.seek(max(file_system.getFileStatus(hadoop_path).getLen() - num_bytes, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raise FileExistsError instead of overwriting."""
    file_system, target_path = _locate(spark, path)
    _, temp_path = _locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


class ManagedFolder:
    """A folder with a unique, random name under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        file_system, hadoop_path = _locate(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        file_system, hadoop_path = _locate(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
