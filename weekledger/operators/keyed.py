"""Per-key deduplication and row selection, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger import tuning

# Number of rows that one task can sort or aggregate in memory.
_ROWS_PER_TASK = 1_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, which must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, which must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def first_per_absent_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    target_df: DataFrame,
    gathered_by: Sequence[str] = (),
    row_count: int = 0,
) -> DataFrame:
    """Return the first row for each key missing from `target_df`. Key comparison is null-safe.

    Existing keys go through the same aggregation, which avoids the shuffle of an anti-join.
    Inserts need every column, so values are aggregated as one struct, which is faster than
    aggregating each column separately.

    If `gathered_by` names a subset of the keys, the shuffle also partitions the rows for writing.
    There is then no map-side aggregation, so the caller must ensure that no key is skewed. The
    partition count is sized for `row_count`, the combined row count of both inputs.
    """
    values = F.struct(*[name for name in df.columns if name not in keys])
    existing_keys_df = target_df.select(*keys, F.lit(True).alias("_taken"))
    combined_df = df.unionByName(existing_keys_df, allowMissingColumns=True)
    return (
        _gathered(combined_df, gathered_by, row_count)
        .groupBy(*keys)
        .agg(
            F.min_by(values, _sort_key(order_by)).alias("_first"),
            F.count("_taken").alias("_stored"),
        )
        .where(F.col("_stored") == 0)
        .select(*keys, "_first.*")
    )


def find_missing_keys(
    keys: DataFrame,
    target_df: DataFrame,
    gathered_by: Sequence[str] = (),
    row_count: int = 0,
) -> DataFrame:
    """The distinct rows of `keys` that `stored` lacks, shuffled as in `first_per_absent_key`."""
    combined_df = keys.withColumn("_taken", F.lit(False)).union(
        target_df.select(*keys.columns, F.lit(True))
    )
    return (
        _gathered(combined_df, gathered_by, row_count)
        .groupBy(*keys.columns)
        .agg(F.bool_or("_taken").alias("_taken"))
        .where(~F.col("_taken"))
        .drop("_taken")
    )


def _gathered(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    if not keys:
        return df
    num_partitions = row_count // _ROWS_PER_TASK + 1
    if num_partitions > tuning.shuffle_partitions(df.sparkSession):
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str, Column], Column],
) -> DataFrame:
    # Use one aggregate per column so that Spark can prune unused columns from the scan.
    sort_key = _sort_key(order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def _sort_key(order_by: Sequence[str]) -> Column:
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `position`.

    Spark plans the filter as a window group limit on both sides of the shuffle, so each task
    emits at most `limit` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).where(F.col("position") <= limit)


def column_max(df: DataFrame, column: Column | str) -> int | None:
    """Return the maximum of an integer column, or None if `df` is empty."""
    return df.agg(F.max(column)).first()[0]


def column_min(df: DataFrame, column: Column | str) -> int | None:
    """Return the minimum of an integer column, or None if `df` is empty."""
    return df.agg(F.min(column)).first()[0]
