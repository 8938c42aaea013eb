"""Hadoop FileSystem helpers for listings and small text files (local, HDFS or object store)."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder. ``modified_at`` is a naive UTC timestamp."""

    name: str
    modified_at: datetime


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and resolved against the working directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries sorted by name, excluding the hidden ones that Spark's readers also skip."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = []
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            ).replace(tzinfo=None)
            entries.append(FileEntry(name, modified_at))
    return sorted(entries)


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total bytes under a folder, or ``(0, 0)`` if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_tail(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    offset = max(file_system.getFileStatus(hadoop_path).getLen() - num_bytes, 0)
    stream = file_system.open(hadoop_path)
    try:
        stream.seek(offset)
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    file_system, target_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    temp_path = target_path.suffix(".draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted when the Spark application exits."""
    folder = qualify_path(spark, f"{parent}/farelane-{uuid.uuid4().hex}")
    create_folder(spark, folder)
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder
