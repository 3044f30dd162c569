"""Size thresholds read from the Spark session config. They affect query plans, never results."""

from pyspark.sql import SparkSession

MAX_BROADCAST_ROWS = "spark.weekledger.maxBroadcastRows"
MIN_SLICE_ROWS = "spark.weekledger.minSliceRows"
MIN_DAY_ROWS = "spark.weekledger.minDayRows"
FILE_ROWS = "spark.weekledger.fileRows"


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of 8-byte values, such as hashes or timestamps, to broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "2000000"))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows for a key to be split across multiple tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "50000"))


def min_day_rows(spark: SparkSession) -> int:
    """Return the minimum number of events a day needs within a load to get its own partition."""
    return int(spark.conf.get(MIN_DAY_ROWS, "20000"))


def file_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of events that a load writes per file."""
    return int(spark.conf.get(FILE_ROWS, "500000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
