"""Upsert rows into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.operators.salting import salted_join


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Merge `source_df` into `target_df` and return the full table.

    `source_df` must have the same columns and one row per key. Matched rows take the source
    values, except for the columns in `keep`. Keys containing a null never match. The `action`
    column records whether each row was updated, inserted or kept.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined_df = salted_join(
        target_df.select(*keys, F.struct(*value_cols).alias("_old")),
        source_df.select(*keys, F.struct(*value_cols).alias("_new")),
        keys,
        # Target rows can be exact duplicates, which only the partition ID can distinguish.
        spread_by=["_old", F.spark_partition_id()],
        how="full",
    )
    action = (
        F.when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )

    def merge_column(name: str) -> Column:
        use_source = action == "inserted" if name in keep else action != "kept"
        return F.when(use_source, new[name]).otherwise(old[name])

    merged_df = joined_df.withColumns({name: merge_column(name) for name in value_cols})
    return merged_df.select(*target_df.columns, action.alias("action"))
