"""Directory helpers that use the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List the names of direct children matching a glob, or none if the directory is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    ]


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories matching a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way everywhere."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but return a percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def change_suffix(spark: SparkSession, path: str, old: str, new: str) -> None:
    """Change the suffix of files in a newly written directory to match their actual format."""
    file_system, _ = _resolve_hadoop_path(spark, path)
    for name in list_children(spark, path):
        if name.endswith(old):
            names = (name, name.removesuffix(old) + new)
            if not file_system.rename(
                *(
                    _resolve_hadoop_path(spark, f"{path}/{file_name}")[1]
                    for file_name in names
                )
            ):
                raise OSError(f"could not rename {path}/{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
