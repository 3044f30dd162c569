"""Exact distinct counts over overlapping date ranges, such as a week and the four before it."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.numbers import percent_change
from weekledger.operators.series import on_spine, week_spine
from weekledger.period import ReportPeriod
from weekledger.reports.facts import COUNT_LABELS, explode_metric_ids
from weekledger.warehouse.calendar import WEEKS_PER_YEAR
from weekledger.warehouse.events import filter_by_date_range

# Maps each span name to the prefix of its start and end date columns in the calendar table.
_CALENDAR_LINKS = {
    "t1w": "week",
    "last_week": "last_1_week",
    "last_4_weeks": "last_4_weeks",
    "last_month": "last_month",
    "last_year_week": "last_year",
}

_SPAN_COLUMNS = ["first_day", "last_day"]


def lookbacks(
    events: DataFrame, calendar: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Compute counts for each week and the lookback spans in its Saturday's calendar row.

    A count is null if the calendar does not define that span.
    """
    day = F.col("full_date")
    week_end_days = calendar.where(
        day.between(period.first_day, period.last_day) & (day == F.col("week_end_date"))
    )
    spans = {
        name: (F.col(f"{prefix}_start_date"), F.col(f"{prefix}_end_date"))
        for name, prefix in _CALENDAR_LINKS.items()
    }
    events_in_range = filter_by_date_range(
        events, period.weeks_before(WEEKS_PER_YEAR), period.last_day
    )
    return _counts_in_spans(events_in_range, week_end_days, ["week_id"], spans)


def recent_weeks_and_months(
    events: DataFrame, period: ReportPeriod, weeks: int = 6, months: int = 12
) -> DataFrame:
    """Compute counts and year-over-year changes for the most recent completed weeks and months."""
    spark = events.sparkSession
    period_start = F.col("period_start")
    first_week_start = period.last_week_start - timedelta(weeks=weeks - 1)
    week_starts = week_spine(spark, first_week_start, period.last_day).toDF(
        "period_start"
    )
    month_starts = spark.range(-months, 0, numPartitions=1).select(
        F.add_months(F.lit(period.as_of.replace(day=1)), F.col("id").cast("int"))
    )
    periods = week_starts.withColumn("grain", F.lit("week")).union(
        month_starts.withColumn("grain", F.lit("month"))
    )

    def choose_by_grain(week_expr: Column, month_expr: Column) -> Column:
        return F.when(F.col("grain") == "week", week_expr).otherwise(month_expr)

    def get_span_bounds(start_date: Column) -> tuple[Column, Column]:
        return start_date, choose_by_grain(
            F.date_add(start_date, 6), F.last_day(start_date)
        )

    last_year_start = choose_by_grain(
        F.date_sub(period_start, 7 * WEEKS_PER_YEAR), F.add_months(period_start, -12)
    )
    spans = {
        "value": get_span_bounds(period_start),
        "last_year_value": get_span_bounds(last_year_start),
    }
    max_lookback = timedelta(days=366 + max(7 * (weeks + 1), 31 * (months + 1)))
    events_in_range = filter_by_date_range(
        events, period.as_of - max_lookback, period.as_of
    )
    counts = _counts_in_spans(
        events_in_range, periods, ["grain", "period_start"], spans
    )
    return counts.withColumn("yoy_pct", percent_change("value", "last_year_value"))


def _counts_in_spans(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    spans: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Return one row per period and metric, with a distinct count column for each named span.

    `periods` must be small (calendar-sized). IDs are deduplicated per day before being joined to
    the spans containing that day, and a span shared by several periods is counted only once.
    """
    span_structs = [
        F.struct(
            F.lit(name).alias("span"),
            start_date.alias("first_day"),
            end_date.alias("last_day"),
        )
        for name, (start_date, end_date) in spans.items()
    ]
    period_spans = periods.select(*keys, F.inline(F.array(*span_structs))).dropna(
        subset=_SPAN_COLUMNS
    )
    span_days = (
        period_spans.select(_SPAN_COLUMNS)
        .distinct()
        .withColumn("event_date", F.explode(F.sequence(*_SPAN_COLUMNS)))
    )
    counts = (
        explode_metric_ids(events, "event_date")
        .distinct()
        .join(F.broadcast(span_days), "event_date")
        .groupBy(*_SPAN_COLUMNS, "metric_type")
        .agg(F.count_distinct("id").alias("count"))
    )
    spine = period_spans.withColumn(
        "metric_type", F.explode(F.lit(list(COUNT_LABELS.values())))
    )
    pivot_exprs = [
        F.max(F.when(F.col("span") == name, F.col("count"))).alias(name)
        for name in spans
    ]
    filled_counts = on_spine(spine, counts, [*_SPAN_COLUMNS, "metric_type"])
    return filled_counts.groupBy(*keys, "metric_type").agg(*pivot_exprs)
