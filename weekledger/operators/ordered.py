"""Window functions for skewed keys that are too large for one task.

A standard window sends all rows for a key to one task. This module range-partitions each large
key by its sort order into roughly equal slices, even if its rows are unevenly distributed in time.
Each window function is evaluated per slice, then combined with a carry value from the key's other
slices. Sampling only determines the slice boundaries: every row is processed, and the result
matches the standard window.

The number of boundaries scales with the shuffle partition count, not the row count. This bounds
the size of both broadcast tables: the boundaries and the carry values (one row per slice).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekledger import tuning
from weekledger.operators.keyed import column_max
from weekledger.sources.scratch import materialize

SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 20

_SLICE_COLUMN = "_slice"
_IS_SPLIT_COLUMN = "_is_cut"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SplitWindow:
    """A window function decomposed into four steps for per-slice evaluation."""

    within: Callable[[WindowSpec], Column]
    """Evaluate the function over one slice of a key."""
    summarise: Callable[[Column], Column]
    """Aggregate a slice into the summary that other slices need, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry value from the key's slice summaries."""
    combine: Callable[[Column, Column], Column] = F.coalesce
    """Combine the within-slice value and the carry value into the final result."""


def _add_carry(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))


def running_sum(value: Column) -> SplitWindow:
    """Return the cumulative sum of a non-null value per key, including the current row."""
    return SplitWindow(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summarise=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add_carry,
    )


def running_count() -> SplitWindow:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def total(value: Column) -> SplitWindow:
    """Return the sum of a non-null value over all rows with the same key."""
    return SplitWindow(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summarise=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        - summary,
        combine=_add_carry,
    )


def previous(value: Column) -> SplitWindow:
    """Return the previous row's value, or null for a key's first row. `value` must be non-null."""
    return SplitWindow(
        within=lambda window: F.lag(value).over(window),
        summarise=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(value: Column) -> SplitWindow:
    """Return the next row's value, or null for a key's last row. `value` must be non-null."""
    return SplitWindow(
        within=lambda window: F.lead(value).over(window),
        summarise=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column) -> SplitWindow:
    """Return the key's last non-null value up to and including the current row (forward fill)."""
    return SplitWindow(
        within=lambda window: F.last(value, True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summarise=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


@dataclass(frozen=True)
class Slices:
    """A DataFrame split into ordered slices. Chained scans and filters reuse the partitioning."""

    sliced: DataFrame
    """The rows with their slice ID and a flag for whether their key was split."""
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all computed columns, without the internal slice columns."""
        return self.sliced.drop(_IS_SPLIT_COLUMN, _SLICE_COLUMN)

    def where(self, condition: Column) -> "Slices":
        """Filter rows by `condition`. Later scans see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **window_funcs: SplitWindow) -> "Slices":
        """Add one new column per window function."""
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        windowed_df = self.sliced.withColumns(
            {name: func.within(slice_window) for name, func in window_funcs.items()}
        )
        if not self.has_cuts:
            return replace(self, sliced=windowed_df)

        split_key = F.when(F.col(_IS_SPLIT_COLUMN), _null_safe_key(self.keys))
        join_condition = (split_key == F.col("_to_key")) & (
            F.col(_SLICE_COLUMN) == F.col("_to_slice")
        )
        combined_cols = {
            name: func.combine(F.col(name), F.col("_carried")[name])
            for name, func in window_funcs.items()
        }
        joined_df = windowed_df.join(
            F.broadcast(self._carried(window_funcs)), join_condition, "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(combined_cols).select(*windowed_df.columns),
        )

    def _carried(self, window_funcs: Mapping[str, SplitWindow]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries_df = (
            self.sliced.where(_IS_SPLIT_COLUMN)
            .groupBy(
                F.col(_SLICE_COLUMN).alias("_to_slice"),
                _null_safe_key(self.keys).alias("_to_key"),
            )
            .agg(
                *[
                    func.summarise(sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
        )
        key_window = Window.partitionBy("_to_key").orderBy("_to_slice")
        carry_cols = [
            func.carry(F.col(name), key_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return summaries_df.select(
            "_to_slice", "_to_key", F.struct(*carry_cols).alias("_carried")
        )


def slice_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_rows: int | None = None,
) -> Slices:
    """Slice `df` for window functions partitioned by `keys` and sorted ascending by `order_by`.

    Null keys are treated like any other, and empty `keys` gives one global window. `order_by`
    must be unique within each key. The input is read several times, so it is materialized first.
    Set `min_rows` to override the session's minimum slice size, e.g. to lower it for wide rows.
    """
    materialized_df = materialize(df)
    boundaries_df = _compute_slice_boundaries(
        materialized_df,
        keys,
        order_by,
        min_rows or tuning.min_slice_rows(df.sparkSession),
    )
    max_boundaries = (
        None if boundaries_df is None else column_max(boundaries_df, F.size("_cuts"))
    )
    if not max_boundaries:
        return Slices(
            materialized_df.withColumn(_SLICE_COLUMN, F.lit(0)),
            keys,
            order_by,
            has_cuts=False,
        )
    joined_df = materialized_df.join(
        F.broadcast(boundaries_df), _key_hash(keys) == F.col("_key_hash"), "left"
    )
    sliced_df = _assign_slice_ids(
        joined_df.withColumn("_position", F.struct(*order_by)), max_boundaries
    )
    return Slices(
        sliced_df.select(*df.columns, _IS_SPLIT_COLUMN, _SLICE_COLUMN),
        keys,
        order_by,
        has_cuts=True,
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_rows: int
) -> DataFrame | None:
    """Return the sorted slice boundaries for each large key, or None if `df` fits in one slice."""
    spark, row_count = df.sparkSession, df.count()
    num_slices = SLICES_PER_PARTITION * tuning.shuffle_partitions(spark)
    rows_per_slice = max(row_count // num_slices, min_rows)
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    sample_df = df.sample(fraction=samples_per_slice / rows_per_slice, seed=0).select(
        _key_hash(keys).alias("_key_hash"), F.struct(*order_by).alias("position")
    )
    # A hot key also skews the sample, so number the sampled rows per range partition.
    partitioned_df = sample_df.repartitionByRange(*sample_df.columns).withColumn(
        "range", F.spark_partition_id()
    )
    row_number = F.row_number().over(
        Window.partitionBy("_key_hash", "range").orderBy("position")
    )
    boundaries_df = partitioned_df.withColumn("number", row_number).where(
        F.col("number") % samples_per_slice == 0
    )
    sorted_boundaries = F.sort_array(F.collect_list("position"))
    return materialize(
        boundaries_df.groupBy("_key_hash").agg(sorted_boundaries.alias("_cuts"))
    )


def _assign_slice_ids(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Assign each row's slice ID: the number of `_cuts` before its `_position`, by binary search.

    Filter on the split flag, never on the slice ID: a predicate on the ID would double in size
    with each projection it is pushed down through.
    """
    slice_id = F.col(_SLICE_COLUMN)
    df = df.withColumns(
        {_IS_SPLIT_COLUMN: F.col("_cuts").isNotNull(), _SLICE_COLUMN: F.lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 2**bit
        is_past_boundary = F.get("_cuts", slice_id + (step - 1)) < F.col("_position")
        df = df.withColumn(
            _SLICE_COLUMN, slice_id + F.when(is_past_boundary, step).otherwise(0)
        )
    return df


def _null_safe_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into one value with null-safe equality."""
    return F.struct(*keys) if keys else F.lit(True)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key. Colliding keys share boundaries, which is safe as any boundaries are valid."""
    return F.xxhash64(F.lit(0), *keys)
