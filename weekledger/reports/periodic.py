"""Activity counts by day, by month, by agent type and year over year."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.functions import dates
from weekledger.functions.numbers import percent_change
from weekledger.functions.trends import Trend
from weekledger.operators.series import date_spine, on_spine, week_spine
from weekledger.period import ReportPeriod
from weekledger.reports.facts import COUNT_LABELS, activity_counts, success_rate
from weekledger.warehouse.calendar import WEEKS_PER_YEAR
from weekledger.warehouse.events import filter_by_date_range


def daily_facts(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute counts for every day of the period, along with jobs started seven days earlier."""
    start_date = period.weeks_before(1)
    end_date = period.last_day
    counts = (
        filter_by_date_range(events, start_date, end_date)
        .groupBy(F.col("event_date").alias("full_date"))
        .agg(
            F.count("*").alias("events"),
            F.count("is_error").alias("errors"),
            *activity_counts(),
        )
    )
    days = date_spine(
        events.sparkSession, "full_date", start_date, end_date
    ).withColumns(
        {
            "weekday": dates.weekday("full_date"),
            "is_weekend": dates.is_weekend("full_date"),
        }
    )
    last_week_jobs_started = Trend(["full_date"], F.year("full_date")).previous(
        "jobs_started", 7
    )
    return (
        on_spine(days, counts, ["full_date"])
        .withColumn("last_week_jobs_started", last_week_jobs_started)
        .where(F.col("full_date") >= period.first_day)
    )


def monthly_review(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute counts and month-over-month changes for each completed month.

    The report starts with the month containing the period's first day.
    """
    first_month = period.first_day.replace(day=1)
    start_date = (first_month - timedelta(days=1)).replace(day=1)
    end_date = period.as_of.replace(day=1) - timedelta(days=1)
    counts = (
        filter_by_date_range(events, start_date, end_date)
        .groupBy(dates.month_start("event_date").alias("month_start"))
        .agg(*activity_counts())
    )
    days = date_spine(events.sparkSession, "month_start", start_date, end_date)
    trend = Trend(["month_start"], F.year("month_start"))
    return (
        on_spine(days.where(F.dayofmonth("month_start") == 1), counts, ["month_start"])
        .withColumn("success_rate_pct", success_rate())
        .withColumns({f"{metric}_pct": trend.change(metric) for metric in COUNT_LABELS})
        .where(F.col("month_start") >= first_month)
    )


def year_over_year(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compare weekly and year-to-date counts with the corresponding weeks 364 days earlier."""
    start_date = period.weeks_before(WEEKS_PER_YEAR)
    end_date = period.last_day
    counts = (
        filter_by_date_range(events, start_date, end_date)
        .groupBy(dates.week_start("event_date").alias("week_start"))
        .agg(*activity_counts())
    )
    trend = Trend(["week_start"], F.year("week_start"), keys=["metric_type"])
    return (
        on_spine(
            week_spine(events.sparkSession, start_date, end_date),
            counts,
            ["week_start"],
        )
        .withColumnsRenamed(COUNT_LABELS)
        .unpivot("week_start", list(COUNT_LABELS.values()), "metric_type", "t1w")
        .withColumn("last_year_t1w", trend.previous("t1w", WEEKS_PER_YEAR))
        .where(F.col("week_start") >= period.first_day)
        .withColumn("yoy_pct", percent_change("t1w", "last_year_t1w"))
        .withColumn("ytd", trend.year_sum("t1w"))
        .withColumn("last_year_ytd", trend.year_sum("last_year_t1w"))
        .withColumn("ytd_pct", percent_change("ytd", "last_year_ytd"))
    )


def review_by_agent_type(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute weekly counts per agent type and overall, with week-over-week change in started jobs.

    A job or account may use several agent types, so the total is a separate distinct count rather
    than a sum. Only total rows are zero-filled for weeks without events.
    """
    group_keys = ["week_start", "is_total", "agent_type"]
    counts = (
        filter_by_date_range(events, period.first_day, period.last_day)
        .withColumn("week_start", dates.week_start("event_date"))
        .groupingSets(
            [["week_start", "agent_type"], ["week_start"]], "week_start", "agent_type"
        )
        .agg((F.grouping("agent_type") == 1).alias("is_total"), *activity_counts())
    )
    zero_totals = week_spine(
        events.sparkSession, period.first_day, period.last_day
    ).withColumns(
        {"is_total": F.lit(True), **{metric: F.lit(0) for metric in COUNT_LABELS}}
    )
    trend = Trend(["week_start"], F.year("week_start"), keys=["is_total", "agent_type"])
    is_consecutive_week = F.datediff("week_start", trend.previous("week_start")) == 7
    return (
        counts.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*[F.sum(metric).alias(metric) for metric in COUNT_LABELS])
        .withColumn(
            "jobs_started_pct",
            F.when(is_consecutive_week, trend.change("jobs_started")),
        )
    )
