"""Event-level drill-down table for the weekly review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.salting import lookup_join, salted_join

EVENT_COLUMNS = ("raw_event_id", "account_id", "job_id", "date_key")


def event_detail(
    events: DataFrame, agent_loc: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per clean event and latest reading of its job, with the calendar week.

    Events with no matching calendar day or reading are kept with nulls. The calendar is broadcast
    unless an outlier date has made it too large. Readings grow with the event log, so they are
    not broadcast.
    """
    weeks = calendar.select("date_key", "week_id", "year")
    readings = agent_loc.select(
        "job_id", F.col("agent_type").alias("loc_agent_type"), "metered_amount"
    )
    salt_columns = ["raw_event_id"]
    events_with_loc = salted_join(
        events.select(*EVENT_COLUMNS), readings, ["job_id"], salt_columns, "left"
    )
    return lookup_join(
        events_with_loc, weeks, ["date_key"], salt_columns, "left"
    ).select(*EVENT_COLUMNS, "week_id", "year", "loc_agent_type", "metered_amount")
