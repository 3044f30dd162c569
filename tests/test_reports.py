"""Test weekly facts, period comparisons and history on datasets small enough to check by hand."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.building import (
    LONG_MAX,
    create_clean_events_df,
    event,
    create_latest_readings_df,
    raw_events,
    raw_loc,
    reading,
)
from tests.comparing import collect_rows, collect_values
from weekledger.period import ReportPeriod
from weekledger.reports import facts, history, review, spans
from weekledger.warehouse.calendar import build_calendar

JANUARY = ReportPeriod(as_of=date(2024, 1, 28))
NEW_YEAR = ReportPeriod(as_of=date(2025, 1, 5), first_week_id=202452)


def _build_weekly_facts(spark, events, readings=(), period=JANUARY, **options):
    input_dfs = (
        create_clean_events_df(spark, *events),
        create_latest_readings_df(spark, *readings),
        build_calendar(spark),
    )
    return facts.weekly_facts(*input_dfs, period, **options)


def test_counts_distinct_jobs_and_accounts_and_zero_fills_empty_weeks(spark):
    events = [
        event("2024-01-06 23:59:59.999999", "started", job="too early"),
        event("2024-01-07", "started"),
        event("2024-01-13", "job start"),
        event("2024-01-13", "completed"),
        event("2024-01-13", "completed", job="j2", account=None),
        event("2024-01-13", "started", job=None, account="j1"),
        event("2024-01-27", "completed"),
        event("2024-01-28", "started", job="too late"),
    ]
    assert collect_rows(
        _build_weekly_facts(spark, events),
        "week_id",
        *facts.SUM_COLUMNS,
        "success_rate_pct",
    ) == [
        (202401, 1, 2, 2, 0, 200),
        (202402, 0, 0, 0, 0, 0),
        (202403, 0, 1, 1, 0, 0),
    ]


def test_loc_is_counted_once_per_event_or_once_per_job(spark):
    events = [event(f"2024-01-{day}") for day in ("08", "09", "10", "15")]
    events.append(event("2024-01-22", job=None))
    readings = [
        reading("2030-01-01", LONG_MAX),
        reading("2024-01-08", 7, agent_type="analysis"),
        reading("2024-01-22", 9, job=None),
    ]
    per_event_df = _build_weekly_facts(spark, events, readings)
    per_job_df = _build_weekly_facts(spark, events, readings, loc_once_per_job=True)
    assert collect_values(per_event_df, "loc_transformed", "week_id") == [
        3 * LONG_MAX,
        LONG_MAX,
        0,
    ]
    assert collect_values(per_job_df, "loc_transformed", "week_id") == [
        LONG_MAX,
        LONG_MAX,
        0,
    ]


def test_year_boundary_splits_week_unless_whole_weeks_is_set(spark):
    events = [event("2024-12-31", "started"), event("2025-01-01", "started")]

    def collect_jobs_started(**options):
        report_df = review.weekly_review(
            _build_weekly_facts(spark, events, period=NEW_YEAR, **options)
        )
        return collect_rows(
            report_df.where("metric_type = 'job_started'"), "year", "t1w", "t4w", "ytd"
        )

    assert collect_jobs_started() == [(2024, 1, 1, 1), (2025, 1, 2, 1)]
    assert collect_jobs_started(whole_weeks=True) == [(2024, 1, 1, 1)]


def test_trailing_windows_are_compared_with_available_prior_weeks(spark):
    sundays = [str(date(2024, 1, 7) + timedelta(weeks=week)) for week in range(6)]
    events = [event(sunday, "completed") for sunday in sundays]
    for job_count, sunday in enumerate(sundays, 1):
        events += [event(sunday, "started", job=f"j{i}") for i in range(job_count)]
    weekly_df = _build_weekly_facts(
        spark, events, period=ReportPeriod(date(2024, 2, 18))
    )
    columns = (
        review.weekly_comparisons(weekly_df).orderBy("week_id").toArrow().to_pydict()
    )
    assert columns["t4w_jobs_started"] == [1, 3, 6, 10, 14, 18]
    assert columns["t4w_jobs_started_pct"] == [None, None, None, None, 1300, 500]
    assert columns["t1w_success_delta"][:3] == [None, -50, Decimal("-16.7")]
    assert columns["t4w_success_rate_avg_pct"][3] == Decimal("52.1")
    assert columns["ytd_active_accounts"] == [1, 2, 3, 4, 5, 6]


def test_review_lists_latest_week_first_and_loc_in_thousands(spark):
    events = [event("2024-01-08", job="j1"), event("2024-01-15", "started", job="j2")]
    readings = [
        reading("2024-01-08", 1249, job="j1"),
        reading("2024-01-15", 1250, job="j2"),
    ]
    weekly_df = _build_weekly_facts(
        spark, events, readings, ReportPeriod(date(2024, 1, 21))
    )
    assert review.weekly_review(weekly_df).drop("year", "week_start").collect() == [
        (202402, "active_account", 1.0, 0.0, None, None, 2.0, None),
        (202402, "job_completed", 0.0, None, 0.0, None, 0.0, None),
        (202402, "job_started", 1.0, None, 1.0, None, 1.0, None),
        (202402, "loc", 1.3, 0.1, 2.5, None, 2.5, None),
        (202401, "active_account", 1.0, None, None, None, 1.0, None),
        (202401, "job_completed", 0.0, None, 0.0, None, 0.0, None),
        (202401, "job_started", 0.0, None, 0.0, None, 0.0, None),
        (202401, "loc", 1.2, None, 1.2, None, 1.2, None),
    ]


def test_review_is_empty_without_a_completed_week(spark):
    weekly_df = _build_weekly_facts(
        spark, [event("2024-01-08")], period=ReportPeriod(date(2024, 1, 13))
    )
    assert review.weekly_review(weekly_df).count() == 0


def test_restatement_reports_changes_and_is_idempotent(spark, warehouse):
    table = warehouse.restated_facts
    events = [event("2024-01-08"), event("2024-01-15", job="j2")]
    history.restate_facts(
        _build_weekly_facts(spark, events, [reading("2024-01-08", 10)]), table
    )
    events.append(event("2024-01-16", "started", job="j2"))
    current_df = _build_weekly_facts(
        spark, events, [reading("2024-02-01", 20)], ReportPeriod(date(2024, 2, 4))
    )
    for _ in range(2):
        history.restate_facts(current_df, table)
    assert collect_rows(
        table.read(), "week_id", "previous_loc_transformed", "status"
    ) == [
        (202401, 10, "loc_changed"),
        (202402, 0, "counts_changed"),
        (202403, 0, "unchanged"),
        (202404, None, "new"),
    ]


def test_first_publication_includes_only_rows_ingested_before_monday_cutoff(spark):
    events_df = raw_events(
        spark,
        event("2024-01-08", " started", ingested="2024-01-15"),
        event("2024-01-08", "started", ingested="2024-01-14 23:59:59"),
        event("2024-01-09", "completed", ingested=None),
        event("2024-01-16", ingested="2024-01-16"),
    )
    readings_df = raw_loc(
        spark,
        reading("2024-01-08", 10, ingested="2023-06-01"),
        reading("2024-01-09", 20, ingested="2024-01-15"),
    )
    published_df = history.facts_as_first_published(
        events_df, readings_df, build_calendar(spark), JANUARY
    )
    assert collect_rows(published_df, "published_on", *facts.SUM_COLUMNS) == [
        (date(2024, 1, 15), 1, 0, 1, 10),
        (date(2024, 1, 22), 0, 0, 1, 20),
        (date(2024, 1, 29), 0, 0, 0, 0),
    ]


def test_lookbacks_count_distinct_accounts_and_return_null_for_missing_periods(spark):
    events_df = create_clean_events_df(spark, event("2024-01-08"), event("2024-01-15"))
    calendar_df = build_calendar(spark, date(2024, 1, 1), date(2024, 12, 31))
    lookbacks_df = spans.lookbacks(
        events_df, calendar_df, ReportPeriod(date(2024, 2, 11), 202405)
    )
    assert collect_rows(
        lookbacks_df.where(F.col("metric_type") == "active_account")
    ) == [(202405, "active_account", 0, 0, 1, 1, None)]
