"""Column expressions for dates and Sunday-to-Saturday weeks.

Timestamps are time-zone-naive and no function here applies a time zone conversion, so results
do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def weekday(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.pmod(F.unix_date(day) + 4, F.lit(7))


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day).isin(0, 6)


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    return F.date_sub(F.next_day(date_of(timestamp), "Sunday"), 7)


def week_end_exclusive(timestamp: Column | str) -> Column:
    """Return the exclusive end of the week for a date or timestamp: 00:00 on the next Sunday."""
    return midnight(F.next_day(date_of(timestamp), "Sunday"))


def week_id(sunday: Column | str) -> Column:
    """Return the week as YYYYWW, where WW is the Sunday's ordinal among that year's Sundays."""
    return (F.year(sunday) * 100 + F.ceil(F.dayofyear(sunday) / 7)).cast("int")


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def midnight(day: Column | date) -> Column:
    """Return 00:00 on the date as a `timestamp_ntz`."""
    return F.lit(day).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of exactly the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col` minus `start_col` in whole seconds, rounded toward negative infinity."""
    # Avoid `timestamp_diff`: it converts through the session time zone and is affected by DST gaps.
    return F.floor((F.col(end_col) - F.col(start_col)).cast("decimal(19,6)")).cast(
        "long"
    )
