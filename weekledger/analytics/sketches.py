"""Approximate metrics using sketches, so tasks shuffle fixed-size summaries instead of raw IDs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger.functions.dates import date_of, month_start, week_start
from weekledger.functions.vocabulary import COMPLETION_NAMES, START_NAMES
from weekledger.operators.series import date_spine, on_spine, week_spine
from weekledger.period import ReportPeriod
from weekledger.sources import schemas
from weekledger.sources.merged import MergedTable
from weekledger.warehouse.layout import Warehouse

# Distinct-count sketches have 2^14 entries, for a standard error of about 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# The size parameter of the quantile sketch, for a rank error of about 0.1 percent.
QUANTILE_SKETCH_SIZE = 4000


def _hash_id_if(column: str, condition: Column) -> Column:
    """Hash non-null IDs where `condition` holds. Sketches would skip unhashed empty strings."""
    return F.when(condition & F.col(column).isNotNull(), F.xxhash64(column))


def estimate_weekly_metrics(raw_events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Estimate weekly started jobs, completed jobs and active accounts without deduplicating.

    A theta sketch depends only on the set of IDs, so duplicate rows don't affect the estimates.
    """

    def estimate_distinct(column: str, condition: Column) -> Column:
        sketch = F.theta_sketch_agg(
            _hash_id_if(column, condition), DISTINCT_SKETCH_BITS
        )
        return F.theta_sketch_estimate(sketch)

    event_name = F.lower("job_event_name")
    estimates = (
        raw_events.where(
            date_of("event_timestamp").between(period.first_day, period.last_day)
        )
        .groupBy(week_start("event_timestamp").alias("week_start"))
        .agg(
            estimate_distinct("job_id", event_name.isin(*START_NAMES)).alias(
                "jobs_started"
            ),
            estimate_distinct("job_id", event_name.isin(*COMPLETION_NAMES)).alias(
                "jobs_completed"
            ),
            estimate_distinct("account_id", F.lit(True)).alias("active_accounts"),
        )
    )
    spine = week_spine(raw_events.sparkSession, period.first_day, period.last_day)
    return on_spine(spine, estimates, ["week_start"])


def build_daily_account_sketches(raw_events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active accounts per day, each at most 16 KB."""
    sketch = F.hll_sketch_agg(F.xxhash64("account_id"), DISTINCT_SKETCH_BITS)
    return (
        raw_events.where(F.col("account_id").isNotNull())
        .groupBy(date_of("event_timestamp").alias("full_date"))
        .agg(sketch.alias("accounts"))
    )


class DailySketches(MergedTable):
    """The incremental `daily_account_sketches` warehouse table. Each raw row is processed once."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.table("daily_account_sketches", schemas.DAILY_SKETCHES)
        )

    def parts(self, raw_events: DataFrame) -> DataFrame:
        return build_daily_account_sketches(raw_events)

    def merge(self, sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("full_date").agg(
            F.hll_union_agg("accounts").alias("accounts")
        )

    def catch_up(self, raw_events: DataFrame) -> None:
        """Merge in the rows added since the last call. `raw_events` must be the full raw log."""
        new_events, label = self.table.unseen(raw_events, "raw_event_id")
        if label:
            self.update(new_events, label)


def estimate_active_accounts(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct accounts in the inclusive date range using only the daily sketches."""
    in_range = sketches.where(F.col("full_date").between(start_date, end_date))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("accounts"))).first()[0]


def estimate_rolling_active_accounts(
    sketches: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Estimate 7-day, 28-day and year-to-date distinct accounts for each day."""
    start_date = min(
        period.first_day - timedelta(days=27), period.first_day.replace(month=1, day=1)
    )
    by_day = Window.orderBy("full_date")
    windows = {
        "accounts_7d": by_day.rowsBetween(-6, 0),
        "accounts_28d": by_day.rowsBetween(-27, 0),
        "accounts_ytd": Window.partitionBy(F.year("full_date")).orderBy("full_date"),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg("accounts").over(window)).alias(name)
        for name, window in windows.items()
    ]
    return (
        date_spine(sketches.sparkSession, "full_date", start_date, period.last_day)
        .join(sketches, "full_date", "left")
        .select("full_date", *estimates)
        .where(F.col("full_date") >= period.first_day)
    )


def estimate_job_size_quantiles(agent_loc: DataFrame) -> DataFrame:
    """Estimate quantiles of metered LOC per job, by month and agent type.

    The KLL sketch stores amounts as 64-bit integers, so large values don't lose precision.
    """
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = F.kll_sketch_agg_bigint("metered_amount", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(ranks.values())))
    return (
        agent_loc.where(F.col("job_id").isNotNull())
        .groupBy(month_start("event_date").alias("month_start"), "agent_type")
        .agg(F.count("*").alias("jobs"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(ranks)}
        )
        .drop("quantiles")
    )


def find_heavy_hitters(
    raw_events: DataFrame,
    columns: tuple[str, ...] = ("account_id", "job_id", "agent_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values in each of `columns` that occur in at least `min_share` of all rows.

    A frequent-items sketch yields at most 2 / `min_share` candidates per column, with no false
    negatives. A second pass counts only the candidates, so the long tail of IDs is never shuffled.
    """
    frequent_items = raw_events.freqItems(list(columns), min_share / 2).toDF(*columns)
    candidates = frequent_items.unpivot(
        [], list(columns), "column_name", "values"
    ).select(
        "column_name",
        F.explode("values").alias("key_value"),
        F.lit(True).alias("is_suspect"),
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        raw_events.unpivot([], list(columns), "column_name", "key_value")
        .join(F.broadcast(candidates), ["column_name", "key_value"], "left")
        .groupBy(
            "column_name",
            F.when(F.col("is_suspect"), F.col("key_value")).alias("key_value"),
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", total_rows)
        .where(F.col("key_value").isNotNull())
        .where(F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
