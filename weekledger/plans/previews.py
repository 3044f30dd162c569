"""Approximate aggregation plans that trade a little accuracy for far less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from weekledger.analytics import sketches
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source


def approx_weekly_facts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate weekly job and account counts directly from the raw log."""
    return sketches.estimate_weekly_metrics(Inputs(spark, source).raw_events, period)


def approx_rolling_active_accounts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Persist daily account sketches and use them to estimate rolling distinct counts."""
    inputs = Inputs(spark, source)
    daily_sketches = sketches.DailySketches(inputs.warehouse)
    daily_sketches.catch_up(inputs.raw_events)
    return sketches.estimate_rolling_active_accounts(daily_sketches.read(), period)


def approx_job_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of metered lines of code per job, by month and agent type."""
    return sketches.estimate_job_size_quantiles(Inputs(spark, source).agent_loc)


def approx_noisy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: accounts, jobs and agents with at least 1% of the event log each."""
    return sketches.find_heavy_hitters(Inputs(spark, source).raw_events)
