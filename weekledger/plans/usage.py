"""Query plans for metered lines of code (LOC)."""

from pyspark.sql import DataFrame, SparkSession

from weekledger.analytics import usage
from weekledger.audits import meters
from weekledger.functions.numbers import cast_decimals_to_double
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source
from weekledger.warehouse.metering import latest_readings


def top_accounts_by_loc(spark: SparkSession, source: Source) -> DataFrame:
    """Return each week's top ten accounts by transformed LOC, with their share of the total."""
    inputs = Inputs(spark, source)
    return cast_decimals_to_double(
        usage.find_top_accounts(inputs.events, inputs.agent_loc)
    )


def weekly_loc_attribution(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the review's per-event transformed LOC with totals that count each job once."""
    inputs = Inputs(spark, source)
    return cast_decimals_to_double(
        usage.compute_weekly_attribution(inputs.events, inputs.agent_loc, period)
    )


def weekly_loc_top_job(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each week's top job by transformed LOC and the weekly total excluding that job."""
    inputs = Inputs(spark, source)
    return cast_decimals_to_double(
        usage.find_weekly_top_job(inputs.events, inputs.agent_loc, period)
    )


def account_monthly_loc(spark: SparkSession, source: Source) -> DataFrame:
    """Write the monthly usage statement per account and agent type."""
    inputs = Inputs(spark, source)
    statement = cast_decimals_to_double(
        usage.build_monthly_statement(inputs.events, inputs.agent_loc)
    )
    return inputs.warehouse.publish("account_monthly_loc", statement)


def loc_increments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the delta between consecutive meter readings and flag decreases."""
    return cast_decimals_to_double(
        usage.compute_reading_deltas(Inputs(spark, source).raw_loc)
    )


def weekly_loc_accrual(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate LOC by agent type and metering week, so that weekly values sum to the totals."""
    return cast_decimals_to_double(
        usage.compute_weekly_accrual(Inputs(spark, source).raw_loc)
    )


def loc_as_of_event(spark: SparkSession, source: Source) -> DataFrame:
    """Join each event to the latest meter reading as of the event timestamp."""
    inputs = Inputs(spark, source)
    return usage.join_readings_as_of(inputs.events, inputs.raw_loc)


def job_loc_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the event log with the meter readings and return mismatched jobs."""
    inputs = Inputs(spark, source)
    return meters.reconcile_jobs(inputs.events, inputs.raw_loc)


def loc_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find meters with an ambiguous latest amount due to key spelling variants or tied readings."""
    return meters.find_ambiguous_meters(Inputs(spark, source).raw_loc)


def loc_upsert_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored meters that the upsert would backdate, decrease or leave with a stale agent."""
    inputs = Inputs(spark, source)
    return meters.find_unsafe_upserts(
        inputs.stored_loc, latest_readings(inputs.raw_loc)
    )


def loc_implausible_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Find latest readings that are negative or implausibly large, for review before billing."""
    return meters.find_outlier_readings(Inputs(spark, source).agent_loc)
