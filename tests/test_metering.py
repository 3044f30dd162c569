"""Tests for selecting the latest meter readings and upserting them into the stored table."""

from datetime import date

import pytest

from tests.building import create_df, create_latest_readings_df, raw_loc, reading
from tests.comparing import collect_rows
from tests.interrupting import Interrupted, interrupt_write
from weekledger.sources import schemas


def test_agent_type_variants_share_one_meter(spark):
    latest_df = create_latest_readings_df(
        spark,
        reading("2024-01-03", 5, agent_type=" Transfomration"),
        reading("2024-01-02", 7, agent_type="transformation"),
    )
    assert collect_rows(latest_df) == [
        ("j1", "g1", "transformation", 5, date(2024, 1, 3), 20240103)
    ]


def test_latest_readings_ignore_null_amounts(spark):
    latest_df = create_latest_readings_df(
        spark, reading("2024-01-01", -4), reading("2024-01-02", None)
    )
    assert collect_rows(latest_df, "metered_amount") == [(-4,)]


def test_timestamp_tie_keeps_last_loaded_reading(spark):
    latest_df = create_latest_readings_df(
        spark, reading("2024-01-01", 9), reading("2024-01-01", 0, agent_id=None)
    )
    assert collect_rows(latest_df, "metered_amount", "agent_id") == [(0, None)]


def test_null_job_ids_are_grouped_as_one_job(spark):
    latest_df = create_latest_readings_df(
        spark, *[reading(f"2024-01-0{day}", day, job=None) for day in (1, 2)]
    )
    assert collect_rows(latest_df, "job_id", "metered_amount") == [(None, 2)]


@pytest.fixture
def meters(spark, warehouse):
    keys = [
        ("j1", "first"),
        ("j1", None),
        ("retired", "first"),
        (None, "first"),
        (None, "first"),
    ]
    stored_rows = [
        (job, agent, "transformation", 10, date(2030, 1, 1), 20300101)
        for job, agent in keys
    ]
    warehouse.meters.adopt(create_df(spark, schemas.AGENT_LOC, stored_rows))
    return warehouse.meters


def test_upsert_updates_amount_and_date_but_not_agent_id(spark, meters):
    raw_df = raw_loc(
        spark, *[reading("2024-01-01", 30, job=job) for job in ("j1", "new", None)]
    )
    for _ in range(2):
        meters.load(raw_df)
    assert collect_rows(meters.billed().drop("agent_type")) == [
        ("j1", 60),
        ("new", 30),
        ("retired", 10),
    ]
    assert collect_rows(meters.upserted().drop("agent_type", "event_date")) == [
        (None, "first", 10, 20300101, "kept"),
        (None, "first", 10, 20300101, "kept"),
        (None, "g1", 30, 20240101, "inserted"),
        ("j1", None, 30, 20240101, "updated"),
        ("j1", "first", 30, 20240101, "updated"),
        ("new", "g1", 30, 20240101, "inserted"),
        ("retired", "first", 10, 20300101, "kept"),
    ]


def test_upsert_ignores_stale_late_arriving_readings(spark, warehouse):
    meters = warehouse.meters
    initial = [
        reading("2024-01-05", 50, job=job) for job in ("late", "newer", "quiet", "tied")
    ]
    incoming = [
        reading("2024-01-04", 40, job="late", agent_id="g2"),
        reading("2024-01-06", 60, job="newer", agent_id="g2"),
        reading("2024-01-05", 55, job="tied", agent_id="g2"),
    ]
    meters.load(raw_loc(spark, *initial))
    meters.load(raw_loc(spark, *initial, *incoming))
    assert collect_rows(meters.upserted(), "job_id", "agent_id", "metered_amount") == [
        ("late", "g1", 50),
        ("newer", "g1", 60),
        ("quiet", "g1", 50),
        ("tied", "g1", 55),
    ]


@pytest.mark.parametrize("after_it", [False, True])
def test_retrying_interrupted_upsert_does_not_duplicate_rows(spark, meters, after_it):
    raw_df = raw_loc(spark, reading("2024-01-01", 30, job=None))
    with pytest.raises(Interrupted), interrupt_write("agent_loc", after_it):
        meters.load(raw_df)
    assert meters.upserted().count() == 5 + after_it
    meters.load(raw_df)
    assert meters.upserted().count() == 6


def test_new_reading_appends_one_row_without_rewriting_files(spark, meters):
    readings = [reading("2024-01-05", 50, job=job) for job in ("j1", "quiet", None)]
    meters.load(raw_loc(spark, *readings))
    files_before = {
        *meters.table.read().inputFiles(),
        *meters.adopted.read().inputFiles(),
    }
    meters.load(raw_loc(spark, *readings, reading("2024-01-06", 60, job=None)))
    assert meters.table.added_since(1).count() == 1
    assert files_before < {
        *meters.table.read().inputFiles(),
        *meters.adopted.read().inputFiles(),
    }
    amounts = collect_rows(
        meters.upserted().where("job_id IS NULL"), "metered_amount", "action"
    )
    assert amounts == [(10, "kept"), (10, "kept"), (60, "inserted")]
