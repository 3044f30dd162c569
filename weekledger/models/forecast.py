"""Forecast started jobs per account as a share of total demand.

Holidays, outages and growth affect all accounts together and leave shares unchanged. Shares can
therefore be estimated over long lookback windows, while the demand level uses only recent weeks.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.analytics.accounts import count_weekly_starts
from weekledger.models.fitting import COEFFICIENT_DECIMALS, fit_blend_weights
from weekledger.period import week_start_of
from weekledger.sources.scratch import materialize
from weekledger.warehouse.calendar import FIRST_DAY

HORIZON_WEEKS = 4

# Only forecast accounts that started a job within this many weeks before the cutoff.
RECENT_WEEKS = 8

# Lookback windows, in weeks, for measuring an account's share of demand.
SHARE_SPANS = (4, 13, 26)


def forecast_started_jobs(events: DataFrame, cutoff: date) -> DataFrame:
    """Return a weekly `forecast` per recently active account for the four weeks from `cutoff`.

    Blend weights for the lookback windows are fitted by backtesting from every fourth Sunday
    since the calendar's first active week. `baseline` is the simple mean of the last four weeks,
    and `jobs_started` is the actual count.
    """
    if cutoff != week_start_of(cutoff):
        raise ValueError(f"The cutoff must be a Sunday: {cutoff}")
    end_date = cutoff + timedelta(weeks=HORIZON_WEEKS, days=-1)
    week_offset = (F.datediff("week_start", F.lit(cutoff)) / 7).cast("int")
    weekly_df = materialize(
        count_weekly_starts(events, FIRST_DAY, end_date).withColumn("week", week_offset)
    )
    demand = dict(
        weekly_df.where(F.col("week") < 0).groupBy("week").sum("jobs_started").collect()
    )
    num_backtests = -min(demand, default=0) // HORIZON_WEEKS

    def sum_demand(week_offsets: range) -> Column:
        """Sum jobs across all accounts for the given weeks, relative to the row's cutoff."""
        origins = range(0, -HORIZON_WEEKS * (num_backtests + 1), -HORIZON_WEEKS)
        totals = [
            sum(demand.get(origin + offset, 0) for offset in week_offsets)
            for origin in origins
        ]
        return F.get(F.lit(totals), "cutoffs_ago")

    shares = [
        F.coalesce(
            F.try_divide(f"last_{span}", sum_demand(range(-span, 0))), F.lit(0.0)
        )
        for span in SHARE_SPANS
    ]
    backtest_forecasts = [share * sum_demand(range(HORIZON_WEEKS)) for share in shares]
    weights = fit_blend_weights(
        materialize(_build_snapshots(weekly_df, 1, num_backtests)),
        backtest_forecasts,
        target=sum(F.col("outcomes")[offset] for offset in range(HORIZON_WEEKS)),
        # Count variance grows with the mean, so the largest account would dominate an unweighted fit.
        weight=1 / (1 + backtest_forecasts[-1]),
    )
    demand_level = median(demand.get(offset, 0) for offset in range(-HORIZON_WEEKS, 0))
    forecast = demand_level * sum(
        share * weight for share, weight in zip(shares, weights)
    )
    return (
        _build_snapshots(weekly_df, 0, 0)
        .select("*", F.posexplode("outcomes").alias("step", "jobs_started"))
        .select(
            "account_id",
            F.date_add(F.lit(cutoff), F.col("step") * 7).alias("week_start"),
            "jobs_started",
            (F.col(f"last_{HORIZON_WEEKS}") / HORIZON_WEEKS).alias("baseline"),
            F.round(forecast, COEFFICIENT_DECIMALS).alias("forecast"),
        )
    )


def _build_snapshots(
    weekly_df: DataFrame, min_cutoffs_ago: int, max_cutoffs_ago: int
) -> DataFrame:
    """Aggregate lookback and horizon job counts per recently active account and cutoff."""
    week_offset = F.col("week") + F.col("cutoffs_ago") * HORIZON_WEEKS

    def sum_jobs(start: int, end: int) -> Column:
        return F.sum(
            F.when(week_offset.between(start, end), F.col("jobs_started")).otherwise(0)
        )

    spans = sorted({*SHARE_SPANS, RECENT_WEEKS, HORIZON_WEEKS})
    # Each week falls in the horizon of one cutoff and in the lookback windows of the next few.
    horizon_cutoff = F.ceil(-F.col("week") / HORIZON_WEEKS).cast("int")
    cutoffs = F.sequence(
        horizon_cutoff - (spans[-1] // HORIZON_WEEKS + 1), horizon_cutoff
    )
    return (
        weekly_df.withColumn("cutoffs_ago", F.explode(cutoffs))
        .where(F.col("cutoffs_ago").between(min_cutoffs_ago, max_cutoffs_ago))
        .where(week_offset.between(-spans[-1], HORIZON_WEEKS - 1))
        .groupBy("account_id", "cutoffs_ago")
        .agg(
            *[sum_jobs(-span, -1).alias(f"last_{span}") for span in spans],
            F.array(
                *[sum_jobs(offset, offset) for offset in range(HORIZON_WEEKS)]
            ).alias("outcomes"),
        )
        .where(F.col(f"last_{RECENT_WEEKS}") > 0)
    )
