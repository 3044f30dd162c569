"""Test building and loading the calendar dimension."""

from collections import Counter
from datetime import date

import pytest

from tests.building import event, raw_events
from tests.comparing import assert_same_rows, collect_rows
from weekledger.warehouse.calendar import build_calendar, extend_calendar, load_calendar


@pytest.fixture(scope="module")
def days(spark):
    return {row.full_date.isoformat(): row for row in build_calendar(spark).collect()}


def test_calendar_row_has_expected_column_values(days):
    assert days["2024-03-31"].asDict() == {
        "date_key": 20240331,
        "full_date": date(2024, 3, 31),
        "year": 2024,
        "month": 3,
        "day": 31,
        "day_name": "Sunday   ",
        "weekday": 0,
        "is_weekend": True,
        "week_id": 202413,
        "week_start_date": date(2024, 3, 31),
        "week_end_date": date(2024, 4, 6),
        "last_1_week_id": 202412,
        "last_1_week_start_date": date(2024, 3, 24),
        "last_1_week_end_date": date(2024, 3, 30),
        "last_4_weeks_start_week_id": 202409,
        "last_4_weeks_start_date": date(2024, 3, 3),
        "last_4_weeks_end_date": date(2024, 3, 30),
        "last_month_start_date": date(2024, 2, 1),
        "last_month_end_date": date(2024, 2, 29),
        "last_year_week_id": 202314,
        "last_year_start_date": date(2023, 4, 2),
        "last_year_end_date": date(2023, 4, 8),
    }


@pytest.mark.parametrize(
    ("day", "week_ids"),
    [
        ("2020-01-01", (201952, None, None, None)),
        ("2020-01-05", (202001, 201952, None, None)),
        ("2020-02-02", (202005, 202004, 202001, None)),
        ("2023-12-31", (202353, 202352, 202349, 202301)),
        ("2024-01-07", (202401, 202353, 202350, 202302)),
        ("2025-01-01", (202452, 202451, 202448, 202353)),
        ("2035-12-31", (203552, 203551, 203548, 203453)),
    ],
)
def test_prior_week_ids_look_back_1_4_and_52_weeks(days, day, week_ids):
    week_columns = (
        "week_id",
        "last_1_week_id",
        "last_4_weeks_start_week_id",
        "last_year_week_id",
    )
    assert tuple(days[day][name] for name in week_columns) == week_ids


def test_only_first_and_last_weeks_are_partial(days):
    days_per_week = Counter(row.week_id for row in days.values())
    assert (len(days), len(days_per_week)) == (5844, 836)
    assert {week: count for week, count in days_per_week.items() if count != 7} == {
        201952: 4,
        203552: 2,
    }
    assert [week for week in days_per_week if week % 100 == 53] == [
        202353,
        202853,
        203453,
    ]


def test_calendar_can_start_at_min_date(spark):
    calendar_df = build_calendar(spark, date.min, date(1, 1, 7))
    assert collect_rows(calendar_df, "date_key", "day_name", "last_1_week_id")[-2:] == [
        (10106, "Saturday ", None),
        (10107, "Sunday   ", 53),
    ]


def test_overlapping_load_inserts_only_missing_dates(warehouse):
    table = warehouse.calendar
    load_calendar(table, date(2024, 1, 7), date(2024, 1, 8))
    load_calendar(table, date(2024, 1, 6), date(2024, 1, 9))
    assert collect_rows(
        table.read_with_load_no(), "date_key", "last_1_week_id", "load_no"
    ) == [
        (20240106, None, 2),
        (20240107, None, 1),
        (20240108, None, 1),
        (20240109, 202353, 2),
    ]


def test_extend_calendar_covers_all_events_and_is_idempotent(spark, warehouse):
    table = warehouse.calendar
    events_df = raw_events(spark, event("2018-07-01"))
    load_calendar(table)
    extend_calendar(table, events_df)
    extended_df = table.read_with_load_no()
    extend_calendar(table, events_df)
    assert extended_df.count() == 5844 + 2 * 365
    assert_same_rows(table.read_with_load_no(), extended_df)
