"""Pairwise comparison within a block that may be too large for one task.

Rows are hash-partitioned into chunks of bounded size. Each task processes a *tile*, comparing one
chunk with itself or with another. Pairs are evaluated inside the task and are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("low_chunk", "high_chunk")


def assign_chunk(n_chunks: Column, *key_cols: Column | str) -> Column:
    """Assign a row to one of `n_chunks` chunks by key hash, so retries are deterministic."""
    return F.pmod(F.xxhash64(*key_cols), n_chunks)


def replicate_to_tiles(df: DataFrame, chunk: Column, n_partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its `chunk` with the first `n_partners` chunks."""
    paired = df.withColumn("chunk", chunk).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_coords = (F.least("chunk", "partner"), F.greatest("chunk", "partner"))
    return paired.withColumns(dict(zip(TILE_KEYS, tile_coords))).drop("partner")


def replicate_to_incremental_tiles(
    df: DataFrame,
    is_resolved: Column,
    n_resolved_chunks: Column,
    n_pending_chunks: Column,
    *key_cols: str,
) -> DataFrame:
    """Replicate rows to tiles covering all pairs except those where both rows are resolved."""
    resolved_chunk = n_pending_chunks + assign_chunk(n_resolved_chunks, *key_cols)
    return replicate_to_tiles(
        df.where(n_pending_chunks > 0),
        F.when(is_resolved, resolved_chunk).otherwise(
            assign_chunk(n_pending_chunks, *key_cols)
        ),
        F.when(is_resolved, n_pending_chunks).otherwise(
            n_pending_chunks + n_resolved_chunks
        ),
    )
