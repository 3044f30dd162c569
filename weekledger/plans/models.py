"""Plans that train and apply models on event data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from weekledger.functions.numbers import cast_decimals_to_double
from weekledger.models import anomalies, causes, churn, completion, forecast, segments
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source


def _backtest_cutoff(period: ReportPeriod) -> date:
    """Return the Sunday four weeks before the period ends, leaving actuals to evaluate against."""
    return period.last_week_start - timedelta(weeks=3)


def job_completion_model(
    spark: SparkSession,
    source: Source,
    *,
    period: ReportPeriod = DEFAULT_PERIOD,
    scored_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict each recent job's probability, as of its start, of completing within a week.

    Only jobs whose first week has fully elapsed are scored.
    """
    scored_to = period.as_of - timedelta(weeks=1, days=1)
    return completion.score_jobs(Inputs(spark, source).events, scored_from, scored_to)


def account_churn_model(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Predict each recently active account's probability of no activity in the next four weeks."""
    return churn.score_accounts(Inputs(spark, source).events, _backtest_cutoff(period))


def account_jobs_forecast(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Forecast four weeks of started jobs per active account, alongside the actuals."""
    return forecast.forecast_started_jobs(
        Inputs(spark, source).events, _backtest_cutoff(period)
    )


def account_usage_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts into five usage segments."""
    return segments.usage_segments(Inputs(spark, source).events)


def error_cause_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster errors by root cause across wordings and languages, and report them per week."""
    return cast_decimals_to_double(causes.weekly_causes(Inputs(spark, source).events))


def metric_anomaly_callouts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Detect daily metric anomalies per agent type, adjusting for trend, weekday and holidays."""
    inputs = Inputs(spark, source)
    return anomalies.detect_anomalies(inputs.events, inputs.agent_loc, period)
