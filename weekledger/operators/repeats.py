"""Prefilter a table to duplicate key candidates ahead of expensive processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.salting import lookup_join
from weekledger.sources.scratch import materialize


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    Duplicates are counted on 8-byte key hashes. If there are few enough duplicate hashes, they
    are broadcast and the full rows are never shuffled.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
    )
    return lookup_join(
        hashed_df, duplicate_hashes_df, ["_hash"], [id_col], "left_semi"
    ).select(*df.columns)
