"""Tests for event cleaning and incremental loads into the clean events table."""

from datetime import date

import pytest

from tests.building import create_clean_events_df, event, raw_events
from tests.comparing import assert_same_rows, collect_rows, collect_values
from weekledger import tuning
from weekledger.operators.keyed import first_per_absent_key
from weekledger.warehouse.events import compact_clean_events, load_clean_events

NOON = "2024-06-12 12:00"


def test_flags_use_untrimmed_event_name(spark):
    names = [
        "Job Start",
        " job_started ",
        "COMPLETED",
        "completed\t",
        "job started",
        None,
    ]
    events_df = create_clean_events_df(spark, *[event(NOON, name) for name in names])
    assert collect_rows(
        events_df, "raw_event_id", "job_event_name", "is_job_start", "is_job_complete"
    ) == [
        (1, "job start", True, False),
        (2, "job_started", False, False),
        (3, "completed", False, True),
        (4, "completed\t", False, False),
        (5, "job started", False, False),
        (6, None, None, None),
    ]


def test_error_flag_is_true_or_null(spark):
    events_df = create_clean_events_df(
        spark, *[event(NOON, job=None, error=text) for text in (None, "", "OOM")]
    )
    assert collect_values(events_df, "is_error", "raw_event_id") == [None, True, True]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_dates_ignore_the_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    events_df = create_clean_events_df(
        spark, event("2024-02-29 23:59:59.999999"), event("2024-03-01")
    )
    assert collect_rows(events_df, "event_date", "date_key") == [
        (date(2024, 2, 29), 20240229),
        (date(2024, 3, 1), 20240301),
    ]


def test_deduplication_keeps_first_row_including_its_nulls(spark):
    events_df = create_clean_events_df(
        spark,
        event(NOON, "Started", raw_event_id=9, error="late"),
        event(NOON, " started", raw_event_id=5, account=None),
    )
    assert collect_rows(
        events_df, "raw_event_id", "account_id", "error_message", "is_job_start"
    ) == [(5, None, None, False)]


@pytest.mark.parametrize("column", ["job_id", "agent_id", "job_event_name"])
def test_rows_with_null_keys_are_not_deduplicated(spark, column):
    assert (
        create_clean_events_df(spark, *[event(NOON) | {column: None}] * 2).count() == 2
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_incremental_load_inserts_only_new_rows(
    spark, warehouse, configure, max_broadcast_rows
):
    configure({tuning.MAX_BROADCAST_ROWS: max_broadcast_rows})
    table = warehouse.clean_events
    initial = [event(NOON, raw_event_id=5), event(NOON, job=None, raw_event_id=6)]
    incoming = [
        event(NOON, "PROGRESS ", raw_event_id=1),
        event(NOON, job=None, raw_event_id=7),
        event("1970-01-01", raw_event_id=9),
        event("1970-01-01", raw_event_id=8),
    ]
    for rows in (initial, initial + incoming, initial + incoming, []):
        load_clean_events(raw_events(spark, *rows), table)
    loaded = collect_rows(table.read_with_load_no(), "raw_event_id", "load_no")
    assert loaded == [(5, 1), (6, 1), (7, 2), (8, 2)]


@pytest.mark.parametrize(
    "max_broadcast_rows, second_load", [(5, (5, 1)), (1, (14, 10))]
)
def test_large_load_shuffles_full_rows_only_near_new_events(
    spark, warehouse, configure, monkeypatch, max_broadcast_rows, second_load
):
    configure({tuning.MAX_BROADCAST_ROWS: max_broadcast_rows})
    shuffled_counts = []

    def record_row_counts(df, keys, order, stored_df, **options):
        shuffled_counts.append((df.count(), stored_df.count()))
        return first_per_absent_key(df, keys, order, stored_df, **options)

    monkeypatch.setattr(
        "weekledger.warehouse.events.first_per_absent_key", record_row_counts
    )
    table = warehouse.clean_events
    initial = [
        event(f"2024-06-0{day} 0{hour}:00") for day in (1, 2, 3) for hour in range(10)
    ]
    timestamps = (
        "2024-06-01 05:00",
        "2024-06-01 05:30",
        "2024-06-02 05:30",
        "2024-06-04",
    )
    incoming = [event(timestamp, job="late") for timestamp in timestamps]
    for rows in (initial, initial + incoming, initial + incoming):
        load_clean_events(raw_events(spark, *rows), table)
    assert (
        collect_values(table.read_with_load_no(), "load_no", "raw_event_id")
        == [1] * 30 + [2] * 4
    )
    assert shuffled_counts == [(30, 0), second_load, (0, 0)]


@pytest.mark.parametrize("others", [10, 300])
def test_reloaded_day_is_deduplicated_by_key_not_raw_id(
    spark, warehouse, as_if_large, others
):
    table = warehouse.clean_events
    initial = [
        event(NOON, job=None, agent_id="x", raw_event_id=-1),
        event(NOON, raw_event_id=-2),
    ]
    initial += [event(NOON, job=f"other{index}") for index in range(others)]
    incoming = [
        event(NOON, job="x", agent_id=None, raw_event_id=-1),
        event(NOON, job="j2", raw_event_id=-2),
        event(NOON, " Progress", raw_event_id=-3),
    ]
    for rows in (initial, initial + incoming):
        load_clean_events(raw_events(spark, *rows), table)
    inserted_df = table.read_with_load_no().where("load_no = 2")
    assert collect_rows(inserted_df, "job_id", "raw_event_id") == [
        ("j2", -2),
        ("x", -1),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    table = warehouse.clean_events
    for job in ("j1", "j2"):
        load_clean_events(raw_events(spark, event(NOON, job=job)), table)
    before_df = table.read()
    compact_clean_events(table)
    assert_same_rows(table.read(), before_df)
    assert (len(before_df.inputFiles()), len(table.read().inputFiles())) == (2, 1)
