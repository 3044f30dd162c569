"""Utilities for storing intermediate results in a way that tolerates executor loss.

Scratch folders are created with random names under `spark.checkpoint.dir`.
They are the only paths this library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from weekledger.sources.folders import escape_glob, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local sessions fall back to a temporary directory and
    all other sessions raise `ValueError`.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weekledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder and return its path.

    The folder is deleted when the enclosing `scratch_scope` exits, or on application
    exit if no scope is active.
    """
    path = f"{shared_folder(spark)}/weekledger-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    scratch_paths = _scoped_folders.get()
    if scratch_paths is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created inside the block and delete them on exit.

    This prevents them from accumulating in long-running jobs.
    """
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch folder as Parquet and read the result back.

    This truncates the lineage. Unlike cached partitions, the files survive executor loss.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
