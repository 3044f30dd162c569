"""Test plans against small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tests.building import parse_timestamp, event, line, reading, write_inputs
from tests.comparing import collect_rows
from weekledger.period import ReportPeriod
from weekledger.plans import all_plans
from weekledger.sources.inputs import INPUT_SCHEMAS

WEEK_1, WEEK_2, WEEK_3 = (date(2024, 1, day) for day in (7, 14, 21))
TWO_WEEKS = ReportPeriod(WEEK_3)


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given events and other tables; the remaining tables are empty."""

    def run_plan(
        name: str, events=(), period: ReportPeriod | None = None, **tables
    ) -> list[tuple]:
        inputs = (
            dict.fromkeys(INPUT_SCHEMAS, ()) | {"raw_agent_events": events} | tables
        )
        kwargs = {"period": period} if period else {}
        return collect_rows(
            all_plans()[name](spark, write_inputs(tmp_path, **inputs), **kwargs)
        )

    return run_plan


def starts(day: str, count: int, account: str | None = "a1", **columns) -> list[dict]:
    """Build start events for `count` distinct jobs on the given day."""
    jobs = [f"{account}-{day}-{index}" for index in range(count)]
    return [event(day, "started", job, account, **columns) for job in jobs]


def test_field_drift(run):
    first_ts = parse_timestamp("2026-01-05")
    last_ts = parse_timestamp("2026-01-06")
    lines = [
        line('{"account_id": "7", "tags": []}', arrived_at=first_ts),
        line('{"account_id": "8"}', arrived_at=last_ts),
        line('{"account_id": 9}', arrived_at=last_ts),
        line('{"account_id": "cut off', arrived_at=last_ts),
    ]
    assert run("landed_field_drift", landed_event_lines=lines) == [
        ("account_id", "number", 1, last_ts, last_ts, True),
        ("account_id", "string", 2, first_ts, last_ts, True),
        ("tags", "array", 1, first_ts, first_ts, False),
    ]


def test_id_variant_overcount(run):
    accounts = ["000000000042", "42", "0000-0000-0042", "000000000043", None]
    events = [event("2024-01-08", job=None, account=account) for account in accounts]
    guid = "00000000-aaaa-4bbb-8ccc-0000000000ff"
    events += [
        event("2024-01-08", "started", job, None) for job in (guid, guid.upper())
    ]
    assert run("id_variant_overcount", events) == [
        (WEEK_1, "active_account", 4, 2, 2),
        (WEEK_1, "job_started", 2, 1, 1),
    ]


def test_job_account_conflicts(run):
    job_accounts = {
        "moved": ["b", "a", "a"],
        "respelled": ["42", "000000000042"],
        "fine": ["a", None],
    }
    events = [
        event(f"2024-01-0{day}", job=job, account=account)
        for job, accounts in job_accounts.items()
        for day, account in enumerate(accounts, 1)
    ]
    assert run("job_account_conflicts", events) == [
        ("moved", 2, "b", "a", False),
        ("respelled", 2, "42", "000000000042", True),
    ]


def test_job_stage_durations(run):
    events = [
        event("2024-01-13 23:59", "analysis_started", job)
        for job in ("j1", "j2", "open")
    ]
    events += [
        event("2024-01-14 00:00", "analysis_completed", "j1"),
        event("2024-01-14 00:09", "analysis_completed", "j2"),
        event("2024-01-15 00:00", "analysis_completed", "j2"),
        event("2024-01-15 00:00", "analysis_completed", "never entered"),
    ]
    assert run("job_stage_durations", events) == [(WEEK_1, "analysis", 3, 2, 60, 600)]


def test_weekly_loc_top_job(run):
    events = [event(f"2024-01-08 0{hour}:00", job="busy") for hour in range(3)]
    events += [event("2024-01-08", job="large"), event("2024-01-15", job="unmetered")]
    readings = [reading("2024-01-01", 40, "busy"), reading("2024-01-01", 100, "large")]
    assert run("weekly_loc_top_job", events, TWO_WEEKS, raw_agent_loc=readings) == [
        (WEEK_1, 220, "busy", 3, 40, 100)
    ]


def test_loc_upsert_dry_run(run):
    columns = {"agent_id": "g1", "agent_type": "transformation", "event_date": WEEK_2}
    jobs = ("fine", "lower", "moved", "older", None)
    stored = [
        {"job_id": job, "metered_amount": 50, "date_key": 20240114} | columns
        for job in jobs
    ]
    readings = [
        reading("2024-01-14", 50, "fine"),
        reading("2024-01-21", 49, "lower"),
        reading("2024-01-21", 60, "moved", agent_id=None),
        reading("2024-01-07", 60, "older"),
        reading("2024-01-07", 1, None),
    ]
    actual = run("loc_upsert_dry_run", raw_agent_loc=readings, stored_agent_loc=stored)
    stored_values = ("transformation", "g1", 50, WEEK_2)
    assert actual == [
        ("lower", *stored_values, "g1", 49, WEEK_3, False, True, False),
        ("moved", *stored_values, None, 60, WEEK_3, False, False, True),
        ("older", *stored_values, "g1", 60, WEEK_1, True, False, False),
    ]


def test_loc_implausible_readings_flags_outliers_and_negatives(run):
    amounts = [100] * 10 + [300] * 10 + [8100, 8101, 0, -1]
    readings = [
        reading("2024-01-07", amount, f"j{job}") for job, amount in enumerate(amounts)
    ]
    assert run("loc_implausible_readings", raw_agent_loc=readings) == [
        ("j21", "g1", "transformation", 8101, WEEK_1, "too_large", 300 * 3**3),
        ("j23", "g1", "transformation", -1, WEEK_1, "negative", 300 * 3**3),
    ]


def test_weekly_facts_maturity(run):
    load_times = [
        "2024-01-14 23:59:59",
        "2024-01-15",
        "2024-01-22",
        "2024-04-07",
        "2024-04-08",
        None,
    ]
    events = [event("2024-01-08", "started", str(ts), None, ts) for ts in load_times]
    assert run("weekly_facts_maturity", events, TWO_WEEKS) == [
        (WEEK_1, "job_started", 1, 2, 3, 4, 6, 16.7)
    ]


def test_review_weeks_and_months(run):
    events = starts("2025-01-05", 3, None) + starts("2024-01-07", 2, None)
    events += starts("2024-01-06", 2, None) + starts("2025-02-02", 9, None)
    rows = run("review_weeks_and_months", events, ReportPeriod(date(2025, 2, 3)))
    assert len(rows) == (6 + 12) * 3
    assert [row for row in rows if row[3] or row[4]] == [
        ("month", date(2025, 1, 1), "job_started", 3, 4, -25),
        ("week", date(2024, 12, 29), "job_started", 0, 2, -100),
        ("week", date(2025, 1, 5), "job_started", 3, 2, 50),
    ]


def test_weekly_review_by_account(run):
    events = starts("2024-01-06", 7) + starts("2024-01-07", 2) + starts("2024-01-20", 3)
    events += [
        *starts("2024-02-04", 1),
        event("2024-02-10", "completed", account="new"),
    ]
    assert run("weekly_review_by_account", events, ReportPeriod(date(2024, 2, 11))) == [
        ("a1", WEEK_1, 2, 0, None, 2, None, 2),
        ("a1", WEEK_2, 3, 0, 50, 5, None, 5),
        ("a1", WEEK_3, 0, 0, -100, 5, None, 5),
        ("a1", date(2024, 1, 28), 0, 0, None, 5, None, 5),
        ("a1", date(2024, 2, 4), 1, 0, None, 4, 100, 6),
        ("new", date(2024, 2, 4), 0, 1, None, 0, None, 0),
    ]


def test_weekly_review_by_agent_type(run):
    events = [
        event("2024-01-08", "started", agent_type=" Transfomration"),
        event("2024-01-09", "started", agent_type=None),
        *starts("2024-01-15", 3),
    ]
    assert run(
        "weekly_review_by_agent_type", events, ReportPeriod(date(2024, 1, 28))
    ) == [
        (WEEK_1, False, None, 1, 0, 1, None),
        (WEEK_1, False, "transformation", 1, 0, 1, None),
        (WEEK_1, True, None, 1, 0, 1, None),
        (WEEK_2, False, "transformation", 3, 0, 1, 200),
        (WEEK_2, True, None, 3, 0, 1, 200),
        (WEEK_3, True, None, 0, 0, 0, -100),
    ]


def test_weekly_year_over_year(run):
    events = starts("2023-01-08", 4, None) + starts("2024-01-13", 5, None)
    rows = run(
        "weekly_year_over_year", events + starts("2024-01-14", 2, None), TWO_WEEKS
    )
    assert len(rows) == 2 * 3
    assert [row for row in rows if row[1] == "job_started"] == [
        (WEEK_1, "job_started", 5, 4, 25, 5, 4, 25),
        (WEEK_2, "job_started", 2, 0, None, 7, 4, 75),
    ]


def test_monthly_review(run):
    events = starts("2023-12-31", 2) + starts("2024-01-31", 3) + starts("2024-03-01", 1)
    events.append(event("2024-01-01", "completed", account="a2"))
    assert run("monthly_review", events, ReportPeriod(date(2024, 3, 31))) == [
        (date(2024, 1, 1), 3, 1, 2, 33.3, 50, None, 100),
        (date(2024, 2, 1), 0, 0, 0, 0, -100, -100, -100),
    ]


def test_account_retention_cohorts(run):
    days = {"a": ["1970-01-01", "2024-01-08", "2024-01-22"], "b": ["2024-01-13"]}
    days["c"] = ["2024-01-21"]
    events = [
        event(day, job=None, account=account)
        for account in days
        for day in days[account]
    ]
    assert run(
        "account_retention_cohorts", events, ReportPeriod(date(2024, 1, 28))
    ) == [
        (WEEK_1, 0, 2, 2, 100),
        (WEEK_1, 1, 2, 0, 0),
        (WEEK_1, 2, 2, 1, 50),
        (WEEK_3, 0, 1, 1, 100),
    ]


def test_weekly_change_drivers(run):
    events = starts("2024-01-06", 2, "idle") + starts("2024-01-08", 3, "z")
    events += starts("2024-01-06", 1, "steady") + starts("2024-01-08", 1, "steady")
    events += [row for account in "edcba" for row in starts("2024-01-08", 1, account)]
    assert run("weekly_change_drivers", events, ReportPeriod(WEEK_2)) == [
        (WEEK_1, "down", 1, "idle", 0, 2, -2),
        (WEEK_1, "up", 1, "z", 3, 0, 3),
        *[
            (WEEK_1, "up", rank, account, 1, 0, 1)
            for rank, account in enumerate("abcd", 2)
        ],
    ]


def test_event_detail_with_loc(run):
    events = [event("2025-01-01"), event("1970-01-01", job=None)]
    readings = [
        reading("2024-01-01", 5),
        reading("2024-01-02", 7),
        reading("2024-01-01", 1, None),
    ]
    readings.append(reading("2024-01-01", 9, agent_type=None))
    assert run("event_detail_with_loc", events, raw_agent_loc=readings) == [
        (1, "a1", "j1", 20250101, 202452, 2025, None, 9),
        (1, "a1", "j1", 20250101, 202452, 2025, "transformation", 7),
        (2, "a1", None, 19700101, None, None, None, None),
    ]


def test_landing_file_audit(run):
    rows = [
        "j,g,t,5,2024-01-08 09:00:00",
        "j,g",
        "j,g,t,5,never",
        "j,g,t,x,2024-01-08 09:00:00",
    ]
    lines = [line("header", line_no=1), *map(line, rows), line("j" * 50 + rows[0])]
    lines.append(line(rows[0], arrived_at=parse_timestamp("2026-01-06")))
    assert run(
        "landing_file_audit", landed_loc_lines=lines, landed_event_lines=[line(None)]
    ) == [
        (
            "events",
            "one.txt",
            1,
            parse_timestamp("2026-01-05 10:00"),
            1,
            0,
            0,
            1,
            0,
            0,
            0,
        ),
        ("loc", "one.txt", 2, parse_timestamp("2026-01-06"), 7, 1, 2, 1, 1, 1, 1),
    ]


def test_ingestion_lag_daily(run):
    timestamps = [
        "2024-01-14 00:00:00.5",
        "2024-01-14",
        "2024-01-13 23:59",
        "2024-01-13 23:00",
    ]
    events = [event(ts, ingested="2024-01-14") for ts in timestamps] + [
        event("2024-01-14")
    ]
    readings = [reading("2024-01-14 00:00:00.5", 1, ingested="2024-01-14")]
    assert run("ingestion_lag_daily", events, raw_agent_loc=readings) == [
        ("events", WEEK_2, 4, 0, 3600, 3600, 1, 2),
        ("loc", WEEK_2, 1, -1, -1, -1, 1, 0),
    ]


def test_spelling_map(run):
    first = parse_timestamp("2024-01-01")
    last = parse_timestamp("2024-02-01")
    events = [
        event(first, "Done\t", job_status=" Starting", agent_type="Transfomration")
    ] * 2
    readings = [
        reading(last, None, agent_type="Transfomration"),
        reading(last, 1, agent_type=None),
    ]
    assert run("spelling_map", events, raw_agent_loc=readings) == [
        ("agent_type", "Transfomration", "transformation", 3, first, last),
        ("job_event_name", "Done\t", "done\t", 2, first, first),
        ("job_status", " Starting", "started", 2, first, first),
    ]


def test_padded_name_undercount(run):
    cases = [
        ("Started", "j1"),
        (" started", "j1"),
        ("started ", "j2"),
        ("started\t", "j3"),
    ]
    cases += [(" completed", None), ("completed ", "j1")]
    events = [event(f"2024-01-08 0{hour}:00", *args) for hour, args in enumerate(cases)]
    assert run("padded_name_undercount", events) == [(WEEK_1, 1, 2, 0, 1, 4)]


def test_job_status_transitions(run):
    statuses = {"j1": ["start", "Starting", None, "running", "start", "failed"]}
    statuses["j2"] = ["started", "running"]
    events = [
        event(f"2024-01-08 00:0{minute}", job=job, job_status=status)
        for job in statuses
        for minute, status in enumerate(statuses[job])
    ]
    assert run("job_status_transitions", events) == [
        ("running", "started", 1, 1, 1, 60),
        ("started", "failed", 1, 1, 1 / 3, 60),
        ("started", "running", 2, 2, 2 / 3, 60),
    ]


def test_weekly_error_rates(run):
    errors = [
        ("j1", "Read TIMEOUT"),
        ("j1", "timed out"),
        (None, ""),
        ("j2", None),
        ("j3", None),
    ]
    events = [
        event(f"2024-01-08 0{hour}:00", job=job, error=error)
        for hour, (job, error) in enumerate(errors)
    ]
    events += [events[0], event("2024-01-14", agent_type=None)]
    assert run("weekly_error_rates", events) == [
        (WEEK_1, "transformation", 5, 3, 1, 3, 1, 1, 60),
        (WEEK_2, None, 1, 0, 0, 1, 0, 0, 0),
    ]


def test_weekly_loc_attribution(run):
    events = [event("2024-01-08"), event("2024-01-09"), event("2024-01-15")]
    readings = [reading("2024-01-08", 3), reading("2024-01-16", 10)]
    readings.append(reading("2024-01-08", 7, "without events"))
    assert run("weekly_loc_attribution", events, TWO_WEEKS, raw_agent_loc=readings) == [
        (WEEK_1, 1, 20, 10, 7),
        (WEEK_2, 1, 10, 10, 10),
    ]


def test_job_loc_reconciliation(run):
    day = parse_timestamp("2024-01-08")
    events = [event(day, "completed", job) for job in ("fine", "free")]
    events += [event(day, job=job) for job in ("open", "young")]
    readings = [
        reading(day, 5, job) for job in ("fine", "open", "ghost", "ghost", None)
    ]
    readings.append(reading(day, None, "free"))
    assert run("job_loc_reconciliation", events, raw_agent_loc=readings) == [
        ("free", "unmetered", 1, 0, day, None),
        ("ghost", "no_events", 0, 2, None, day),
        ("open", "unfinished", 1, 1, day, day),
    ]


def test_stream_error_windows(run):
    error_event = event("2024-01-08 10:14:59", error="Timeout")
    events = [
        event("2024-01-08 10:15"),
        event("2024-01-08 09:15"),
        error_event,
        error_event,
    ]
    assert run("stream_error_windows", events) == [
        (parse_timestamp(f"2024-01-08 {start}"), "transformation", 2, 1, 1)
        for start in ("09:15", "09:30", "09:45", "10:00")
    ]
