"""Tests for date functions, exact arithmetic and string normalisation."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.building import LONG_MAX, parse_timestamp, create_df
from tests.comparing import collect_values
from weekledger.functions import dates, numbers, vocabulary
from weekledger.operators.series import date_spine
from weekledger.period import ReportPeriod


def test_date_functions_match_standard_library(spark):
    days_df = date_spine(spark, "day", date(1965, 1, 1), date(2040, 12, 31))
    week_start_col = dates.week_start("day")
    calendar_df = days_df.select(
        "day",
        dates.date_key("day"),
        dates.weekday("day"),
        week_start_col,
        dates.week_id(week_start_col),
    )
    for day, date_key, weekday, week_start, week_id in calendar_df.collect():
        assert date_key == int(f"{day:%Y%m%d}")
        assert weekday == int(f"{day:%w}")
        assert week_start == day - timedelta(days=weekday)
        assert week_id == int(f"{week_start:%Y%U}")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_seconds_round_down_and_ignore_daylight_saving(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    intervals = [
        (
            1,
            parse_timestamp("2024-03-10 01:30:00.5"),
            parse_timestamp("2024-03-10 02:30:00"),
        ),
        (
            2,
            parse_timestamp("2024-11-03 00:30:00"),
            parse_timestamp("2024-11-03 02:30:00"),
        ),
        (
            3,
            parse_timestamp("2024-01-01 00:00:00.000001"),
            parse_timestamp("2024-01-01"),
        ),
    ]
    df = create_df(spark, "id int, start timestamp_ntz, end timestamp_ntz", intervals)
    durations_df = df.withColumn("seconds", dates.seconds_between("start", "end"))
    assert collect_values(durations_df, "seconds", "id") == [3599, 7200, -1]


def test_percent_rounds_half_up_without_double_rounding(spark):
    pairs = [
        (part, whole) for part in range(-40, 41) for whole in (-16, 0, 3, 16, 80, 2000)
    ]
    pairs += [(499_999_997, 10**12), (LONG_MAX, 1), (LONG_MAX - 1, LONG_MAX), (1, None)]
    df = create_df(spark, "part bigint, whole bigint", pairs)
    for part, whole, percent in df.select(
        "*", numbers.percent("part", "whole")
    ).collect():
        with localcontext(prec=60, rounding=ROUND_HALF_UP):
            expected = (
                (Decimal(100 * part) / whole).quantize(Decimal("0.1"))
                if whole
                else None
            )
        assert percent == expected


def test_wide_decimal_sum_avoids_bigint_overflow(spark):
    amounts_df = create_df(spark, "amount bigint", [(LONG_MAX,), (1,)])
    assert amounts_df.agg(F.sum(numbers.to_wide_decimal("amount"))).first()[0] == 2**63


@pytest.mark.parametrize("listed", [[], [-LONG_MAX - 1, 7], list(range(50))])
def test_isin_integers_matches_python_membership(spark, listed):
    values = [-LONG_MAX - 1, 0, 7, 50]
    df = create_df(spark, "value bigint", [(value,) for value in values])
    filtered_df = df.where(numbers.isin_integers("value", listed))
    assert collect_values(filtered_df, "value") == [
        value for value in values if value in listed
    ]


@pytest.mark.parametrize(
    ("standardise", "spellings"),
    [
        (
            vocabulary.standard_status,
            {
                "create": "created",
                " Creating ": "created",
                "START": "started",
                "starting": "started",
                "stopping": "stopped",
                "Failed ": "failed",
                "start\t": "start\t",
                " start": " start",
                "ÉCHEC": "échec",
                "  ": "",
                None: None,
            },
        ),
        (
            vocabulary.standard_agent_type,
            {
                " Transfomration ": "transformation",
                "Tranformation": "tranformation",
                None: None,
            },
        ),
    ],
)
def test_spellings_are_standardised_idempotently(spark, standardise, spellings):
    df = create_df(spark, "text string", [(text,) for text in spellings])
    standardised_col = standardise("text")
    assert dict(df.select("text", standardised_col).collect()) == spellings
    assert dict(df.select("text", standardise(standardised_col)).collect()) == spellings


@pytest.mark.parametrize(
    ("as_of", "last_day"),
    [(date(2026, 2, 28), date(2026, 2, 21)), (date(2026, 3, 1), date(2026, 2, 28))],
)
def test_period_ends_on_last_saturday_before_as_of_date(as_of, last_day):
    assert ReportPeriod(as_of).last_day == last_day


@pytest.mark.parametrize(
    ("week_id", "first_day"),
    [
        (202401, date(2024, 1, 7)),
        (202353, date(2023, 12, 31)),
        (202453, date(2025, 1, 5)),
    ],
)
def test_period_starts_with_first_week_at_or_after_week_id(week_id, first_day):
    assert ReportPeriod(first_week_id=week_id).first_day == first_day
