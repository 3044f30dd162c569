"""Staging tables for operators that make multiple passes over a corpus.

Tables are written to the cluster's shared folder, so executor loss only affects the current pass.
Data is freed as soon as it is no longer needed, so disk usage doesn't accumulate across passes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekledger.sources.folders import escape_glob
from weekledger.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table and let Spark clean up the upstream shuffle files."""
    return _materialize(df, create_scratch_folder(df.sparkSession))


def stage_only_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _materialize(compute(), folder)


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.mode("append").parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))
