"""Path and folder utilities built on the Hadoop FileSystem API."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No folder at {path}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the subfolder names under `path`, or an empty list if it does not exist."""
    statuses = _glob_statuses(spark, f"{escape_glob(path)}/*")
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def finished_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of subfolders under `path` that contain a `_SUCCESS` marker."""
    markers = _glob_statuses(spark, f"{escape_glob(path)}/*/_SUCCESS")
    return [marker.getPath().getParent().getName() for marker in markers]


def _glob_statuses(spark: SparkSession, pattern: str) -> list[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(hadoop_path) or [])
