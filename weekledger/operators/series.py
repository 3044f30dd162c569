"""Date spines and zero-filling of gaps in aggregated time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(
    spark: SparkSession,
    date_col: str,
    start_date: date,
    end_date: date,
    step_days: int = 1,
) -> DataFrame:
    """Return the dates from `start_date` through `end_date`; empty if the range is reversed."""
    start, end = ((day - date(1970, 1, 1)).days for day in (start_date, end_date))
    epoch_days = spark.range(start, max(start, end + 1), step_days, numPartitions=1)
    return epoch_days.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias(date_col)
    )


def week_spine(spark: SparkSession, first_sunday: date, end_date: date) -> DataFrame:
    """Return the Sundays from `first_sunday` through `end_date` as `week_start`."""
    return date_spine(spark, "week_start", first_sunday, end_date, step_days=7)


def on_spine(
    spine: DataFrame, totals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `totals` onto `spine`, filling missing metrics with zero.

    `totals` must have at most one row per calendar period, so it is small enough to broadcast.
    """
    metric_cols = [name for name in totals.columns if name not in join_keys]
    joined = spine.join(F.broadcast(totals), list(join_keys), "left")
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in metric_cols}
    )


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    end_date: date,
    step_days: int,
    max_fill_rows: int | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing period between a key's first row and `end_date`.

    `series` must have one row per key and date, none after `end_date`, and all other columns
    must be numeric. `max_fill_rows` caps the rows added per gap: a window that looks back n rows
    needs only n zero rows after each input row to give correct results.
    """
    metric_cols = [name for name in series.columns if name not in (*keys, date_col)]
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap_end = F.coalesce(F.date_sub(next_date, step_days), F.lit(end_date))
    gap_size = (F.datediff(gap_end, date_col) / step_days).cast("int")
    if max_fill_rows is not None:
        gap_size = F.least(gap_size, F.lit(max_fill_rows))
    step = F.col("_step")
    return (
        series.withColumn("_gap", gap_size)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
        .select(
            *keys,
            F.date_add(date_col, step * step_days).alias(date_col),
            *[
                F.when(step == 0, F.col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ],
        )
    )
