"""Weekly account activity metrics.

Events are aggregated to one row per account and week before any window function is applied, so
window partition size is bounded by the number of calendar weeks, even for high-volume accounts.
"""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from weekledger.functions.dates import week_start
from weekledger.functions.numbers import percent
from weekledger.functions.trends import TRAILING_ROWS, Trend
from weekledger.operators.components import component_roots
from weekledger.operators.keyed import top_per_key
from weekledger.operators.salting import salted_join
from weekledger.operators.series import fill_gaps, on_spine, week_spine
from weekledger.period import ReportPeriod
from weekledger.reports.facts import count_jobs_where
from weekledger.sources.scratch import materialize
from weekledger.warehouse import calendar
from weekledger.warehouse.events import filter_by_date_range


def group_by_account_week(
    events: DataFrame, start_date: date, end_date: date
) -> GroupedData:
    """Group events in the inclusive date range by account and week, excluding null accounts."""
    filtered = filter_by_date_range(events, start_date, end_date).where(
        F.col("account_id").isNotNull()
    )
    return filtered.groupBy("account_id", week_start("event_date").alias("week_start"))


def count_weekly_starts(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct jobs started per account and week, omitting weeks with no starts."""
    start_events = events.where(F.col("is_job_start") & F.col("job_id").isNotNull())
    jobs_started = F.count_distinct("job_id").alias("jobs_started")
    return group_by_account_week(start_events, start_date, end_date).agg(jobs_started)


def _fill_inactive_weeks(
    weekly: DataFrame, period: ReportPeriod, most: int | None = None
) -> DataFrame:
    return fill_gaps(
        weekly, ["account_id"], "week_start", period.last_week_start, 7, most
    )


def _weekly_trend(*keys: str) -> Trend:
    return Trend(["week_start"], F.year("week_start"), keys)


def review_by_account(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute weekly job counts and trend metrics for each account from its first active week."""
    weekly_counts = group_by_account_week(
        events, period.first_day, period.last_day
    ).agg(
        count_jobs_where("is_job_start").alias("jobs_started"),
        count_jobs_where("is_job_complete").alias("jobs_completed"),
    )
    trend = _weekly_trend("account_id")
    return _fill_inactive_weeks(weekly_counts, period).withColumns(
        {
            "t1w_pct": trend.change("jobs_started"),
            "t4w": trend.trailing_sum("jobs_started"),
            "t4w_pct": trend.trailing_change("jobs_started"),
            "ytd": trend.year_sum("jobs_started"),
        }
    )


def count_active_accounts(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute exact weekly, four-week and year-to-date distinct accounts as of each Saturday.

    Each account is attributed to its last active week in the four-week window and to its first
    active week in the year, so the distinct counts reduce to sums of weekly counts.
    """
    start_date = period.weeks_before(calendar.WEEKS_PER_YEAR)
    end_date = period.last_day
    week_end_year = F.year(F.date_add("week_start", 6))
    by_account = Window.partitionBy("account_id").orderBy("week_start")
    # December activity in a week that ends in January doesn't count towards the new year.
    active_year = F.when(F.col("last_year") == week_end_year, week_end_year)
    prev_active_year = F.max(active_year).over(
        by_account.rowsBetween(Window.unboundedPreceding, -1)
    )
    days_to_next = F.datediff(F.lead("week_start").over(by_account), "week_start")
    lags = range(TRAILING_ROWS)

    weekly = (
        group_by_account_week(events, start_date, end_date)
        .agg(F.year(F.max("event_date")).alias("last_year"))
        .withColumn("opens_year", active_year > F.coalesce(prev_active_year, F.lit(0)))
        .withColumn("returns_in", F.coalesce(days_to_next / 7, F.lit(TRAILING_ROWS)))
        .groupBy("week_start")
        .agg(
            F.count_if("opens_year").alias("first_in_year"),
            *[
                F.count_if(F.col("returns_in") > lag).alias(f"away_{lag}")
                for lag in lags
            ],
        )
    )
    trend = Trend(["week_start"], week_end_year)
    return (
        on_spine(
            week_spine(events.sparkSession, start_date, end_date),
            weekly,
            ["week_start"],
        )
        .select(
            "week_start",
            F.col("away_0").alias("t1w_accounts"),
            sum(trend.previous(f"away_{lag}", lag) for lag in lags).alias(
                "t4w_accounts"
            ),
            trend.year_sum("first_in_year").alias("ytd_accounts"),
        )
        .where(F.col("week_start") >= period.first_day)
    )


def _get_active_weeks(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return each account's active weeks, dropping dates before the calendar as clock errors."""
    return (
        group_by_account_week(events, calendar.FIRST_DAY, period.last_day)
        .count()
        .drop("count")
    )


def compute_growth_accounting(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Count active accounts (split into new, retained and returned) and lapsed accounts by week."""
    days_since_active = F.datediff(
        "week_start", _weekly_trend("account_id").previous("week_start")
    )
    weekly = (
        _get_active_weeks(events, period)
        .withColumn("days_away", days_since_active)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_accounts"),
            F.count_if(F.col("days_away").isNull()).alias("new_accounts"),
            F.count_if(F.col("days_away") == 7).alias("retained_accounts"),
            F.count_if(F.col("days_away") > 7).alias("returned_accounts"),
        )
    )
    spine = week_spine(events.sparkSession, period.weeks_before(1), period.last_day)
    lapsed = _weekly_trend().previous("active_accounts") - F.col("retained_accounts")
    return (
        on_spine(spine, weekly, ["week_start"])
        .withColumn("lapsed_accounts", lapsed)
        .where(F.col("week_start") >= period.first_day)
    )


def compute_retention_cohorts(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute weekly retention for account cohorts defined by first active week."""
    activity = (
        _get_active_weeks(events, period)
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("account_id"))
        )
        .groupBy("cohort_week", "week_start")
        .agg(F.count("*").alias("active_accounts"))
    )
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return fill_gaps(
        activity, ["cohort_week"], "week_start", period.last_week_start, 7
    ).select(
        "cohort_week",
        (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        "active_accounts",
        percent("active_accounts", cohort_size).alias("retention_pct"),
    )


def find_top_movers(
    events: DataFrame, period: ReportPeriod, top_n: int = 5
) -> DataFrame:
    """Return each week's `top_n` accounts by increase and by decrease in jobs started."""
    weekly_starts = count_weekly_starts(events, period.weeks_before(1), period.last_day)
    prev_starts = F.coalesce(
        _weekly_trend("account_id").previous("jobs_started"), F.lit(0)
    )
    change = F.col("jobs_change")
    changes = (
        _fill_inactive_weeks(weekly_starts, period, most=1)
        .withColumn("previous_jobs_started", prev_starts)
        .withColumn(
            "jobs_change", F.col("jobs_started") - F.col("previous_jobs_started")
        )
        .where((change != 0) & (F.col("week_start") >= period.first_day))
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    keys = ["week_start", "direction"]
    return top_per_key(
        changes, keys, [F.abs(change).desc(), "account_id"], top_n
    ).select(
        *keys,
        "position",
        "account_id",
        "jobs_started",
        "previous_jobs_started",
        "jobs_change",
    )


def detect_volume_anomalies(
    events: DataFrame,
    period: ReportPeriod,
    min_baseline: float = 1,
    spike_factor: float = 3,
) -> DataFrame:
    """Find weeks in which an account's job starts spike or drop to zero.

    The baseline is the account's average over the previous four weeks.
    """
    if min_baseline <= 0:
        raise ValueError(
            "min_baseline must be positive: an idle account cannot fall silent."
        )
    weekly_starts = count_weekly_starts(
        events, period.weeks_before(TRAILING_ROWS), period.last_day
    )
    window = (
        Window.partitionBy("account_id")
        .orderBy("week_start")
        .rowsBetween(-TRAILING_ROWS, -1)
    )
    started = F.col("jobs_started")
    baseline = F.col("baseline")
    alert = F.when(started == 0, "silent").when(
        started >= spike_factor * baseline, "spike"
    )
    return (
        _fill_inactive_weeks(weekly_starts, period, most=TRAILING_ROWS)
        .withColumn("baseline", F.sum(started).over(window) / TRAILING_ROWS)
        .where((baseline >= min_baseline) & (F.col("week_start") >= period.first_day))
        .withColumn("alert", alert)
        .dropna(subset=["alert"])
    )


def cluster_accounts_by_shared_agents(events: DataFrame) -> DataFrame:
    """Group accounts into connected components based on shared agents.

    Each account is linked only to the minimum account ID (the anchor) of each of its agents.
    This yields the same components as linking every pair of accounts that share an agent.
    """
    pairs = materialize(
        events.select("account_id", "agent_id").dropna(subset=["account_id"]).distinct()
    )
    with_agent = pairs.dropna(subset=["agent_id"])
    anchors = with_agent.groupBy("agent_id").agg(F.min("account_id").alias("anchor"))
    edges = salted_join(with_agent, anchors, ["agent_id"], ["account_id"])
    roots = component_roots(edges.select("account_id", "anchor")).toDF(
        "account_id", "root"
    )

    # Attribute each agent to its anchor account so it is counted once per component.
    agent_counts = anchors.select(
        F.col("anchor").alias("account_id"), F.lit(1).alias("agents")
    )
    accounts = materialize(
        agent_counts.unionByName(pairs.select("account_id", F.lit(0).alias("agents")))
        .groupBy("account_id")
        .agg(F.sum("agents").alias("agents"))
        .join(roots, "account_id", "left")
        .select(
            "account_id", F.coalesce("root", "account_id").alias("group_id"), "agents"
        )
    )
    group_sizes = accounts.groupBy("group_id").agg(
        F.count("*").alias("group_accounts"), F.sum("agents").alias("group_agents")
    )
    joined = salted_join(accounts, group_sizes, ["group_id"], ["account_id"])
    return joined.select("account_id", "group_id", "group_accounts", "group_agents")
