"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.operators.ordered import running_sum, slice_in_order, total


def exact_percentiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    percentiles: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each named percentile per key as the value at nearest rank ceil(percent / 100 * n).

    `counts_df` has one row per combination of `keys` and `order_by`, with its frequency in
    `count`; the first `order_by` column is the value. `extra_aggs` adds further aggregates over
    those rows. Values are ranked slice by slice, whereas Spark's built-in exact percentile
    collects all of a group's values in one task.
    """
    weight = F.col("count")
    ranked_slices = slice_in_order(counts_df, keys, order_by).scan(
        _rank=running_sum(weight), _n=total(weight)
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("_rank") * 100 >= F.col("_n") * percent, F.col(order_by[0]))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked_slices.rows.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
