"""Salted equi-joins that distribute skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger import tuning
from weekledger.functions.numbers import map_integers

SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 100

# Tracking this many keys per salt keeps the sketch's overcount below one salt bucket's row count.
_TRACKED_KEYS_PER_SALT = 4
_MAX_TRACKED_KEYS = 400_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a `lookup` with few rows per join key.

    Equivalent to `rows.join(lookup, keys, how)`. One extra pass over `rows` finds hot keys with a
    fixed-size sketch and allocates salts in proportion to their row counts. Each row's salt comes
    from the hash of `spread_by`, so it is stable across task retries. Only the lookup rows for
    hot keys are replicated.
    """
    rows, lookup = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, lookup)
    )
    salts_per_key = salt_counts(rows, "_key_hash")
    if not salts_per_key:
        return rows.drop("_key_hash").join(lookup.drop("_key_hash"), list(keys), how)

    num_salts = F.coalesce(map_integers("_key_hash", salts_per_key), F.lit(1))
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
    if how in ("inner", "left", "left_semi", "left_anti"):
        joined_df = salted_df.join(
            lookup.withColumn("_salt", exploded_salts), [*keys, "_salt"], how
        )
    else:
        # Replicate only keys known to exist in `rows`, so unmatched replicas are safe to drop.
        hot_keys_df = rows.where(num_salts > 1).select(*keys, "_key_hash").distinct()
        key_salts_df = hot_keys_df.select(*keys, exploded_salts.alias("_copy"))
        replicated_df = lookup.join(key_salts_df, list(keys), "left")
        joined_df = (
            salted_df.withColumn("_is_row", F.lit(True))
            .join(
                replicated_df.withColumn("_salt", F.coalesce("_copy", F.lit(0))),
                [*keys, "_salt"],
                how,
            )
            .where(F.col("_is_row") | F.col("_copy").isNull())
        )
    return joined_df.drop("_salt", "_key_hash", "_is_row", "_copy")


def salt_counts(rows: DataFrame, key_hash_col: str) -> dict[int, int]:
    """Map each integer key hash that needs multiple salts to its salt count, highest first."""
    total_salts = min(
        SALTS_PER_PARTITION * tuning.shuffle_partitions(rows.sparkSession),
        _MAX_TRACKED_KEYS // _TRACKED_KEYS_PER_SALT,
    )
    top_k_expr = f"approx_top_k(`{key_hash_col}`, {total_salts}, {_TRACKED_KEYS_PER_SALT * total_salts})"
    row_count, top_keys = rows.agg(F.count("*"), F.expr(top_k_expr)).first()
    rows_per_salt = max(row_count // total_salts, MIN_ROWS_PER_SALT)
    return {
        key_hash: count // rows_per_salt
        for key_hash, count in top_keys
        if count >= 2 * rows_per_salt
    }


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Count a narrow, materialized `lookup`; use a broadcast join if small, else a salted join."""
    if lookup.count() * len(lookup.columns) <= tuning.max_broadcast_rows(
        rows.sparkSession
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)
