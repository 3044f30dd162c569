"""Plans for account analytics."""

from pyspark.sql import DataFrame, SparkSession

from weekledger.analytics import accounts
from weekledger.functions.numbers import cast_decimals_to_double
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source


def weekly_review_by_account(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Write the weekly review for each account, including inactive weeks."""
    inputs = Inputs(spark, source)
    review_df = cast_decimals_to_double(
        accounts.review_by_account(inputs.events, period)
    )
    return inputs.warehouse.publish("weekly_review_by_account", review_df)


def distinct_active_accounts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return exact distinct active account counts over one week, four weeks and year to date."""
    return accounts.count_active_accounts(Inputs(spark, source).events, period)


def account_growth_weekly(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count new, retained, reactivated and churned accounts per week."""
    return accounts.compute_growth_accounting(Inputs(spark, source).events, period)


def account_retention_cohorts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute weekly retention rates for account cohorts, grouped by first active week."""
    return cast_decimals_to_double(
        accounts.compute_retention_cohorts(Inputs(spark, source).events, period)
    )


def weekly_change_drivers(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find each week's top five accounts by increase in started jobs, and top five by decrease."""
    return accounts.find_top_movers(Inputs(spark, source).events, period)


def account_volume_alerts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Detect weeks in which an account's started jobs spike or drop to zero."""
    return accounts.detect_volume_anomalies(Inputs(spark, source).events, period)


def shared_agent_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that are connected through shared agents."""
    return accounts.cluster_accounts_by_shared_agents(Inputs(spark, source).raw_events)
