"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory in a listing."""

    name: str
    path: str
    is_folder: bool


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str, prefix: str = "") -> list[FileEntry]:
    """List directory entries whose names start with `prefix`. By default, skip hidden entries as Spark does.

    If `path` is a file, list the file itself.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        f"{prefix or '[^_.]'}*"
    )
    entries = [
        (status.getPath(), status.isDirectory())
        for status in file_system.listStatus(hadoop_path, glob_filter)
    ]
    return [
        FileEntry(child.getName(), child.toString(), is_folder)
        for child, is_folder in entries
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that this application named and created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme included and relative segments resolved."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
