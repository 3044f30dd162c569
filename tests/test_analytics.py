"""Test boundary conditions of the analytics and audit rules with worked examples."""

from datetime import date

import pytest

from tests.building import (
    LONG_MAX,
    parse_timestamp,
    create_clean_events_df,
    event,
    create_latest_readings_df,
    raw_events,
    raw_loc,
    reading,
)
from tests.comparing import collect_rows, collect_values
from weekledger.analytics import accounts, errors, jobs, statuses, usage
from weekledger.audits import constraints, deliveries, meters, values
from weekledger.period import ReportPeriod
from weekledger.warehouse.feeds import EVENT_FEED


def test_job_spans_ignore_completions_before_first_start(spark):
    events_df = create_clean_events_df(
        spark,
        event("2024-01-01", "completed"),
        event("2024-01-02", "completed"),
        event("2024-01-02", "started", agent_type=None),
        event("2024-01-02", "job start"),
        event("2024-01-03", "completed", job="never started"),
    )
    assert collect_rows(jobs.compute_job_spans(events_df)) == [
        ("j1", parse_timestamp("2024-01-02"), parse_timestamp("2024-01-02"), None, "a1")
    ]


def test_each_start_event_begins_new_attempt(spark):
    event_names = [
        "completed",
        "started",
        "progress",
        "started",
        "completed",
        "progress",
        "started",
    ]
    rows = [
        event(f"2024-01-0{day}", name, error="" if name == "progress" else None)
        for day, name in enumerate(event_names, 1)
    ]
    attempts_df = jobs.sessionize_attempts(create_clean_events_df(spark, *rows))
    assert collect_rows(
        attempts_df, "attempt_no", "events", "outcome", "was_retried"
    ) == [
        (1, 2, "errored", True),
        (2, 3, "completed", True),
        (3, 1, "open", False),
    ]


def test_status_history_and_completion_probabilities_follow_transitions(spark):
    def make_status_events(job_id: str, *states: str | None) -> list[dict]:
        return [
            event(f"2024-01-0{day}", job=job_id, job_status=state)
            for day, state in enumerate(states, 1)
        ]

    retried_events = make_status_events(
        "j1", "start", None, "Starting", "failed", "started", "completed", "archived"
    )
    events_df = create_clean_events_df(
        spark, *retried_events, *make_status_events("j2", "started", "failed")
    )
    periods_df = statuses.build_status_history(events_df).where("job_id = 'j1'")
    assert collect_rows(periods_df, "period_no", "job_status", "valid_to", "events")[
        ::2
    ] == [
        (1, "started", parse_timestamp("2024-01-04"), 2),
        (3, "started", parse_timestamp("2024-01-06"), 1),
        (5, "archived", None, 1),
    ]
    assert collect_rows(statuses.estimate_completion_probabilities(events_df)) == [
        ("completed", 1, 1),
        ("failed", 2, pytest.approx(1 / 4)),
        ("started", 3, pytest.approx(1 / 2)),
    ]


def test_job_is_stuck_after_more_than_one_week_of_inactivity(spark):
    events_df = create_clean_events_df(
        spark,
        event("2024-01-07 23:59:59", "started", job="silent"),
        event("2024-01-15", "completed", job="silent"),
        event("2024-01-08", "started", job="recent"),
        event("2024-01-01", "started", job="failed", job_status="failed"),
        event("2024-01-01", "completed", job="restarted"),
        event("2024-01-02", "started", job="restarted"),
    )
    stuck_df = jobs.find_stuck_jobs(events_df, date(2024, 1, 15))
    assert collect_rows(stuck_df, "job_id", "silent_days") == [
        ("restarted", 13),
        ("silent", 8),
    ]


def test_jobs_sharing_a_boundary_timestamp_are_concurrent(spark):
    events_df = raw_events(
        spark,
        event("2024-01-01", job="long"),
        event("2024-01-08 10:00", job="long"),
        event("2024-01-08 10:00", job="brief"),
        event("1970-01-01", job="brief"),
    )
    assert collect_rows(
        jobs.compute_peak_concurrency(events_df, ReportPeriod(date(2024, 1, 14)))
    )[:3] == [
        (date(2024, 1, 7), 1, 1, parse_timestamp("2024-01-07")),
        (date(2024, 1, 8), 2, 2, parse_timestamp("2024-01-08 10:00")),
        (date(2024, 1, 9), 0, 0, parse_timestamp("2024-01-09")),
    ]


def test_year_to_date_excludes_december_days_of_first_week(spark):
    events_df = create_clean_events_df(
        spark,
        event("2024-12-31", account="old"),
        event("2025-01-01", account="new"),
        event("2025-01-06", account="new"),
    )
    counts_df = accounts.count_active_accounts(
        events_df, ReportPeriod(date(2025, 1, 12), 202452)
    )
    assert collect_rows(counts_df) == [
        (date(2024, 12, 29), 2, 2, 1),
        (date(2025, 1, 5), 1, 2, 1),
    ]


def test_inactive_account_is_flagged_until_baseline_expires(spark):
    events_df = create_clean_events_df(
        spark, *[event("2024-01-01", "started", job=job) for job in "abcd"]
    )
    alerts_df = accounts.detect_volume_anomalies(
        events_df, ReportPeriod(date(2024, 3, 3))
    )
    assert collect_rows(alerts_df, "week_start", "baseline", "alert") == [
        (date(2024, 1, day), 1, "silent") for day in (7, 14, 21, 28)
    ]


def test_spike_threshold_is_three_times_baseline(spark):
    jobs_by_account = {
        "at": ("abcd", "efg"),
        "below": ("abcd", "ef"),
        "too new": ("abc", "defghi"),
    }
    rows = [
        event(day, "started", job=account + job, account=account)
        for account, weekly_jobs in jobs_by_account.items()
        for day, started_jobs in zip(("2024-01-01", "2024-01-08"), weekly_jobs)
        for job in started_jobs
    ]
    alerts_df = accounts.detect_volume_anomalies(
        create_clean_events_df(spark, *rows), ReportPeriod(date(2024, 1, 14))
    )
    assert collect_rows(alerts_df, "account_id", "alert") == [("at", "spike")]


def test_accounts_cluster_by_shared_agents_not_id_collisions_or_nulls(spark):
    edges = [("c", "x"), ("b", "x"), ("b", "d"), ("a", "d"), ("d", None), ("a", None)]
    rows = [
        event("2024-01-08", account=account, agent_id=agent) for account, agent in edges
    ]
    assert collect_rows(
        accounts.cluster_accounts_by_shared_agents(raw_events(spark, *rows))
    ) == [
        *[(account, "a", 3, 2) for account in "abc"],
        ("d", "d", 1, 0),
    ]


def test_monthly_statement_attributes_job_to_earliest_account(spark):
    account_ids = [None, "first", "second"]
    rows = [
        event(f"2024-01-0{day}", account=account_id)
        for day, account_id in enumerate(account_ids, 1)
    ]
    readings_df = create_latest_readings_df(
        spark, reading("2024-03-05", 10), reading("2024-03-05", 7, job="unknown")
    )
    statement_df = usage.build_monthly_statement(
        create_clean_events_df(spark, *rows), readings_df
    )
    assert collect_rows(statement_df, "account_id", "metered_lines") == [
        (None, 7),
        ("first", 10),
    ]


def test_top_accounts_break_ties_by_id_and_report_share_of_weekly_total(spark):
    events_df = create_clean_events_df(
        spark, *[event("2024-01-08", job=name, account=name) for name in "abc"]
    )
    amounts = {"a": 40, "b": 40, "c": 20}
    readings_df = create_latest_readings_df(
        spark, *[reading("2024-01-08", amounts[name], job=name) for name in amounts]
    )
    top_accounts_df = usage.find_top_accounts(events_df, readings_df, count=1)
    assert collect_rows(top_accounts_df, "account_id", "share") == [("a", 0.4)]


def test_reading_deltas_are_exact_beyond_64_bits(spark):
    amounts = [("2024-01-01", LONG_MAX), ("2024-01-02", 5), ("2024-01-02", -LONG_MAX)]
    deltas_df = usage.compute_reading_deltas(
        raw_loc(spark, *[reading(*pair) for pair in amounts])
    )
    assert collect_rows(deltas_df, "raw_loc_id", "added_lines", "went_down") == [
        (1, LONG_MAX, False),
        (3, -2 * LONG_MAX, True),
    ]


def test_ambiguous_meter_reports_range_of_candidate_readings(spark):
    readings_df = raw_loc(
        spark,
        reading("2024-01-01", 1),
        reading("2024-01-02", 90, agent_type="Transfomration"),
        reading("2024-01-03", 30),
        reading("2024-01-03", 40),
        *[reading("2024-01-03", 5, job="merely repeated")] * 2,
    )
    assert collect_rows(meters.find_ambiguous_meters(readings_df)) == [
        ("j1", "transformation", 2, 2, 40, 30, 90)
    ]


def test_file_is_replay_when_all_keyed_rows_came_from_other_files(spark):
    events_df = raw_events(
        spark,
        *[
            event("2024-01-01", source_file=name)
            for name in ("first", "first", "again")
        ],
        *[event("2024-01-02", source_file=name) for name in (None, "again")],
        event("2024-01-03", job=None, source_file="again"),
    )
    assert collect_rows(deliveries.detect_file_replays(events_df)) == [
        ("again", 3, 2, 2, 2, "first", True),
        ("first", 2, 2, 1, 0, None, False),
    ]


def test_feed_gap_threshold_is_six_hours_inclusive(spark):
    times = ["00:10", "00:30", "06:30", "12:29:59.999999"]
    raw_df = raw_events(spark, *[event(f"2024-01-08 {time}") for time in times])
    gaps_df = deliveries.find_feed_gaps(raw_df, EVENT_FEED, date(2024, 1, 9)).where(
        "NOT is_open"
    )
    assert collect_rows(gaps_df, "silent_since", "seconds") == [
        (parse_timestamp("2024-01-08 00:30"), 6 * 3600)
    ]


def test_stalled_feed_is_reported_despite_future_timestamps(spark):
    raw_df = raw_events(spark, event("2024-01-08 18:00"), event("2030-01-01"))
    assert collect_rows(
        deliveries.find_feed_gaps(raw_df, EVENT_FEED, date(2024, 1, 9))
    ) == [
        (
            "events",
            parse_timestamp("2024-01-08 18:00"),
            parse_timestamp("2024-01-09"),
            6 * 3600,
            True,
        )
    ]


def test_column_profile_measures_width_in_code_points(spark):
    account_ids = ["\U0001f600" * 20, "9" * 21, "9" * 21, "9" * 12, "  ", "\t", None]
    raw_df = raw_events(
        spark, *[event("2024-01-08", account=account_id) for account_id in account_ids]
    )
    profile_df = values.profile_columns(raw_df, "log").where(
        "column_name = 'account_id'"
    )
    assert collect_rows(profile_df) == [("log", "account_id", 7, 1, 1, 5, 21, 2, 5)]


def test_counts_violations_for_each_constraint_type(spark):
    raw_df = raw_events(
        spark,
        *[event("2024-01-08", account="9" * 20, raw_event_id=1)] * 3,
        *[event("2024-01-08", raw_event_id=None)] * 2,
        event(None, account="9" * 21),
    )
    violations_df = constraints.count_violations(raw_df, constraints.RAW_EVENTS).where(
        "violations > 0"
    )
    assert collect_rows(violations_df, "rule", "column_names", "violations") == [
        ("not_null", "event_timestamp", 1),
        ("not_null", "raw_event_id", 2),
        ("unique", "raw_event_id", 2),
        ("width", "account_id", 1),
    ]


def test_error_signature_masks_alphanumeric_runs_containing_digits(spark):
    events_df = create_clean_events_df(
        spark, event("2024-01-01", error=" Step a7F-12_x: ü9 FAILED \nat line 3")
    )
    assert collect_values(
        errors.summarise_error_signatures(events_df), "signature"
    ) == ["step #-#_x: ü# failed"]
