"""File operations that PySpark does not expose, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileMetadata(NamedTuple):
    path: str
    size: int
    modified_at: int


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in `folder` in descending order, or nothing if it does not exist."""
    filesystem, pattern = resolve(spark, f"{escape_glob(folder)}/*")
    sorted_entries = filesystem.globStatus(pattern) or []
    for entry in reversed(sorted_entries):
        yield entry.getPath().getName()


def list_files(spark: SparkSession, path: str) -> list[FileMetadata]:
    """Return sorted metadata for a file or a folder's entries; empty if `path` does not exist."""
    filesystem, hadoop_path = resolve(spark, path)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(
        FileMetadata(
            entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
        )
        for entry in entries
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which cannot be partially written. Fails if it exists."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.create(hadoop_path, False).close()
