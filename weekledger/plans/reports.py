"""Plans for the weekly review and related reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekledger.functions.numbers import cast_decimals_to_double
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source
from weekledger.reports import detail, facts, history, periodic, review, spans
from weekledger.sources.scratch import materialize
from weekledger.warehouse.events import clean_events
from weekledger.warehouse.metering import latest_readings


def _build_weekly_facts(
    inputs: Inputs, period: ReportPeriod, **options: bool
) -> DataFrame:
    tables = inputs.events, inputs.reviewed_loc, inputs.calendar
    return facts.weekly_facts(*tables, period, **options)


def _format_for_output(facts_df: DataFrame) -> DataFrame:
    return cast_decimals_to_double(facts_df.drop("week_start"))


def weekly_facts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute job and account counts, transformed LOC and success rate per completed week."""
    return _format_for_output(_build_weekly_facts(Inputs(spark, source), period))


def weekly_comparisons(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare weekly facts with the prior week, the trailing four weeks and the year to date."""
    return cast_decimals_to_double(
        review.weekly_comparisons(_build_weekly_facts(Inputs(spark, source), period))
    )


def weekly_review(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the weekly business review: one row per week and metric, newest first."""
    return review.weekly_review(_build_weekly_facts(Inputs(spark, source), period))


def weekly_review_whole_weeks(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the weekly review without splitting weeks at the year boundary."""
    return review.weekly_review(
        _build_weekly_facts(Inputs(spark, source), period, whole_weeks=True)
    )


def weekly_review_loc_per_job(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the weekly review, counting a job's LOC once per week instead of once per event."""
    return review.weekly_review(
        _build_weekly_facts(Inputs(spark, source), period, loc_once_per_job=True)
    )


def weekly_facts_restate(
    spark: SparkSession,
    source: Source,
    *,
    period: ReportPeriod = DEFAULT_PERIOD,
    published_on: date = date(2026, 1, 4),
) -> DataFrame:
    """Restate the stored weekly facts and report which published weeks changed.

    If the warehouse has no facts yet, it is first seeded with a snapshot as of `published_on`.
    """
    inputs = Inputs(spark, source)
    table = inputs.warehouse.restated_facts
    if not table.load_count():
        events = clean_events(history.loaded_before(inputs.raw_events, published_on))
        readings = latest_readings(history.loaded_before(inputs.raw_loc, published_on))
        published_period = replace(period, as_of=published_on)
        history.restate_facts(
            facts.weekly_facts(events, readings, inputs.calendar, published_period),
            table,
        )
    history.restate_facts(_build_weekly_facts(inputs, period), table)
    return _format_for_output(table.read())


def weekly_facts_first_published(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each week's point-in-time facts as of the following Monday."""
    inputs = Inputs(spark, source)
    return _format_for_output(
        history.facts_as_first_published(
            inputs.raw_events, inputs.raw_loc, inputs.calendar, period
        )
    )


def weekly_facts_maturity(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Measure the completeness of weekly counts on the next Monday and as late data arrives."""
    return cast_decimals_to_double(
        history.weekly_completeness(Inputs(spark, source).events, period)
    )


def weekly_lookback_spans(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare weekly counts with the calendar's week, four-week, month and year lookbacks."""
    inputs = Inputs(spark, source)
    return spans.lookbacks(inputs.events, inputs.calendar, period)


def review_weeks_and_months(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the review's trend chart data: the last six weeks and twelve months, year over year."""
    return cast_decimals_to_double(
        spans.recent_weeks_and_months(Inputs(spark, source).events, period)
    )


def weekly_year_over_year(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare weekly and year-to-date metrics with the same weeks of the prior year."""
    return cast_decimals_to_double(
        periodic.year_over_year(Inputs(spark, source).events, period)
    )


def monthly_review(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count jobs and accounts per completed month, with month-over-month comparisons."""
    return cast_decimals_to_double(
        periodic.monthly_review(Inputs(spark, source).events, period)
    )


def daily_facts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count daily events, errors, jobs and accounts, alongside the same day of the prior week."""
    return periodic.daily_facts(Inputs(spark, source).events, period)


def weekly_review_by_agent_type(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count weekly jobs and accounts per agent type, with a rollup across all types."""
    events = Inputs(spark, source).events
    return cast_decimals_to_double(periodic.review_by_agent_type(events, period))


def event_detail_with_loc(spark: SparkSession, source: Source) -> DataFrame:
    """Write the drill-down table: each event with its week and its job's latest readings."""
    inputs = Inputs(spark, source)
    events = materialize(inputs.events.select(*detail.EVENT_COLUMNS))
    detail_df = detail.event_detail(events, inputs.agent_loc, inputs.calendar)
    return inputs.warehouse.publish("event_detail", detail_df)
