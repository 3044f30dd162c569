"""Weekly facts: started and completed jobs, active accounts and transformed lines of code.

Events are pre-aggregated to one row per week and member, where a member is a job or an account.
Every fact is a sum over members. This reduces a skewed job to one row per week before the join
with meter readings, and lets facts be updated per member when rows arrive late.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.numbers import to_wide_decimal, percent
from weekledger.operators.series import on_spine
from weekledger.period import ReportPeriod
from weekledger.sources import schemas
from weekledger.warehouse.events import filter_by_date_range
from weekledger.warehouse.metering import filter_transformed_readings

WEEK_KEYS = ("week_id", "year", "week_start")
MEMBER_KEYS = ("member", "is_job")
SUM_COLUMNS = (
    "jobs_started",
    "jobs_completed",
    "active_accounts_weekly",
    "loc_transformed",
)

# Maps each activity count column to its label in long-format reports.
COUNT_LABELS = {
    "jobs_started": "job_started",
    "jobs_completed": "job_completed",
    "active_accounts": "active_account",
}


def weekly_facts(
    events: DataFrame,
    agent_loc: DataFrame,
    calendar: DataFrame,
    period: ReportPeriod | None = None,
    *,
    whole_weeks: bool = False,
    loc_once_per_job: bool = False,
) -> DataFrame:
    """Compute facts for each completed week from clean events, latest readings and the calendar.

    A week that spans a year boundary produces one row per year, unless `whole_weeks` is set. A
    job's LOC is counted once for each of its events in the week, unless `loc_once_per_job` is set.
    The period defaults to all completed weeks as of today. Sums and rates are exact decimals.
    """
    period = period or ReportPeriod()
    days = report_days(calendar, period, whole_weeks)
    members = merge_members(
        member_events(
            filter_by_date_range(events, period.first_day, period.last_day), days
        )
    )
    members_with_loc = members.join(lines_per_job(agent_loc), list(MEMBER_KEYS), "left")
    return total_by_week(member_contributions(members_with_loc, loc_once_per_job), days)


def report_days(
    calendar: DataFrame, period: ReportPeriod, whole_weeks: bool = False
) -> DataFrame:
    """Map each `date_key` in the period's completed weeks to its week keys."""
    is_complete = F.col("week_end_date") < period.as_of
    return calendar.where(
        is_complete & (F.col("week_id") >= period.first_week_id)
    ).select(
        "date_key",
        "week_id",
        F.year("week_start_date").alias("year") if whole_weeks else "year",
        F.col("week_start_date").alias("week_start"),
    )


def member_events(
    events: DataFrame, days: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Unpivot each event on a reported day into one row for its job and one for its account.

    `days` has at most one row per calendar day, so it is small enough to broadcast.
    """
    stacked_members = F.stack(
        F.lit(2), "job_id", F.lit(True), "account_id", F.lit(False)
    )
    return (
        events.join(F.broadcast(days), "date_key")
        .select(
            *WEEK_KEYS,
            stacked_members.alias(*MEMBER_KEYS),
            F.lit(1).alias("events"),
            F.col("is_job_start").alias("started"),
            F.col("is_job_complete").alias("completed"),
            *extra_columns,
        )
        .where(F.col("member").isNotNull())
    )


def merge_members(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate event-level or pre-aggregated member rows to one row per week and member."""
    return members.groupBy(*WEEK_KEYS, *MEMBER_KEYS, *extra_keys).agg(
        F.sum("events").alias("events"),
        F.bool_or("started").alias("started"),
        F.bool_or("completed").alias("completed"),
    )


def lines_per_job(agent_loc: DataFrame) -> DataFrame:
    """Sum transformed LOC per metered job into `lines`, keyed by `MEMBER_KEYS`."""
    readings_by_job = filter_transformed_readings(agent_loc).groupBy(
        F.col("job_id").alias("member")
    )
    job_loc = readings_by_job.agg(
        F.sum(to_wide_decimal("metered_amount")).alias("lines")
    )
    return job_loc.withColumn("is_job", F.lit(True))


def member_contributions(
    members: DataFrame, loc_once_per_job: bool = False, weight: Column | int = 1
) -> DataFrame:
    """Compute each member's contribution to its weekly totals.

    `members` must include a `lines` column. A weight of -1 retracts the contribution.
    """
    is_job = F.col("is_job")
    contributions = {
        "jobs_started": (is_job & F.col("started")).cast("long"),
        "jobs_completed": (is_job & F.col("completed")).cast("long"),
        "active_accounts_weekly": (~is_job).cast("long"),
        "loc_transformed": to_wide_decimal("lines")
        * (1 if loc_once_per_job else F.col("events")),
    }
    return members.select(
        *WEEK_KEYS,
        *[(expr * weight).alias(name) for name, expr in contributions.items()],
    )


def total_by_week(contributions: DataFrame, days: DataFrame) -> DataFrame:
    """Sum contributions into one fact row per reported week, including weeks with no activity."""
    totals = contributions.groupBy(*WEEK_KEYS).agg(
        *[F.sum(name).alias(name) for name in SUM_COLUMNS]
    )
    facts = on_spine(days.select(*WEEK_KEYS).distinct(), totals, WEEK_KEYS)
    return facts.withColumn("success_rate_pct", success_rate())


def success_rate() -> Column:
    """Return completed jobs as a percentage of jobs started in the same period (may exceed 100)."""
    rate = F.coalesce(percent("jobs_completed", "jobs_started"), F.lit(0))
    return rate.cast(schemas.WEEKLY_FACTS["success_rate_pct"].dataType)


def count_jobs_where(condition: Column | str) -> Column:
    """Return an aggregate expression counting distinct jobs among events matching `condition`."""
    predicate = F.col(condition) if isinstance(condition, str) else condition
    return F.count_distinct(F.when(predicate, F.col("job_id")))


def activity_counts() -> list[Column]:
    """Return distinct-count aggregates for started jobs, completed jobs and active accounts."""
    return [
        count_jobs_where("is_job_start").alias("jobs_started"),
        count_jobs_where("is_job_complete").alias("jobs_completed"),
        F.count_distinct("account_id").alias("active_accounts"),
    ]


def explode_metric_ids(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each event into one row per applicable `metric_type`, with the `id` to count."""
    id_exprs = {
        "jobs_started": F.when(F.col("is_job_start"), F.col("job_id")),
        "jobs_completed": F.when(F.col("is_job_complete"), F.col("job_id")),
        "active_accounts": F.col("account_id"),
    }
    wide_df = events.select(
        *passthrough_columns,
        *[expr.alias(COUNT_LABELS[metric]) for metric, expr in id_exprs.items()],
    )
    return wide_df.unpivot(list(passthrough_columns), None, "metric_type", "id").where(
        F.col("id").isNotNull()
    )
