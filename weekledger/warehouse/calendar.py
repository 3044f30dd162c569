"""The calendar dimension: one row per day, with its Sunday-based week and prior-period columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions import dates
from weekledger.operators.series import date_spine
from weekledger.sources import schemas
from weekledger.sources.table import Table

# Default date range of the calendar.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2035, 12, 31)

# Names of weekdays 0 to 6. The calendar right-pads them with spaces to the longest name's length.
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
DAY_NAME_WIDTH = 9

# "Last year" is 364 days earlier, which preserves the weekday but not always the week number.
WEEKS_PER_YEAR = 52


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the calendar from `start_date` to `end_date`, inclusive.

    All columns are derived from the day by date arithmetic. Columns that reference a prior week
    are null if that week falls entirely outside the calendar.
    """
    day = F.col("full_date")
    week_start = dates.week_start(day)
    month_start = dates.month_start(day)

    def get_prior_week_start(weeks_ago: int) -> Column:
        prior_start = F.date_sub(week_start, 7 * weeks_ago)
        return F.when(
            F.date_add(prior_start, 6) >= F.lit(str(start_date)).cast("date"),
            prior_start,
        )

    last_week, four_weeks_ago, last_year = map(
        get_prior_week_start, (1, 4, WEEKS_PER_YEAR)
    )
    columns = {
        "date_key": dates.date_key(day),
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "day_name": F.rpad(
            F.get(F.lit(DAY_NAMES), dates.weekday(day)), DAY_NAME_WIDTH, " "
        ),
        "weekday": dates.weekday(day),
        "is_weekend": dates.is_weekend(day),
        "week_id": dates.week_id(week_start),
        "week_start_date": week_start,
        "week_end_date": F.date_add(week_start, 6),
        "last_1_week_id": dates.week_id(last_week),
        "last_1_week_start_date": last_week,
        "last_1_week_end_date": F.date_add(last_week, 6),
        "last_4_weeks_start_week_id": dates.week_id(four_weeks_ago),
        "last_4_weeks_start_date": four_weeks_ago,
        "last_4_weeks_end_date": F.date_add(last_week, 6),
        "last_month_start_date": F.add_months(month_start, -1),
        "last_month_end_date": F.date_sub(month_start, 1),
        "last_year_week_id": dates.week_id(last_year),
        "last_year_start_date": last_year,
        "last_year_end_date": F.date_add(last_year, 6),
    }
    days = date_spine(spark, "full_date", start_date, end_date)
    return days.withColumns(columns).select(*schemas.CALENDAR.names)


def load_calendar(
    table: Table, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> None:
    """Insert missing days from `start_date` through `end_date`. Existing rows are unchanged."""
    missing_days = build_calendar(table.spark, start_date, end_date).join(
        table.read(), "date_key", "left_anti"
    )
    table.append(missing_days, label=f"{start_date}_through_{end_date}")


def extend_calendar(table: Table, events: DataFrame) -> None:
    """Extend the stored calendar by whole years to cover every `event_timestamp`."""
    event_years = events.select(F.year(dates.date_of("event_timestamp")).alias("year"))
    years = event_years.union(table.read().select("year"))
    min_year, max_year = years.agg(F.min("year"), F.max("year")).first()
    if min_year is not None:
        load_calendar(table, date(min_year, 1, 1), date(max_year, 12, 31))
