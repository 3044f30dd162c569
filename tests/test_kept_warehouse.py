"""Tests that incremental warehouse loads match a full recompute while processing only new data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import event, line, raw_events, raw_loc, reading, write_inputs
from tests.comparing import assert_same_rows, collect_rows, run_sql, collect_values
from tests.interrupting import Interrupted, interrupt_write
from weekledger import ReportPeriod, Warehouse, refresh_warehouse, tuning
from weekledger.analytics.sketches import DailySketches
from weekledger.plans import all_plans, sql
from weekledger.plans.inputs import DEFAULT_PERIOD
from weekledger.sources import table as tables
from weekledger.streaming.facts import LiveFacts
from weekledger.streaming.jobs import facts_stream
from weekledger.streaming.runner import backfill_stream
from weekledger.warehouse.archive import archive_raw_logs
from weekledger.warehouse.events import load_clean_events
from weekledger.warehouse.feeds import EVENT_FEED, FEEDS, LOC_FEED
from weekledger.warehouse.metering import latest_readings

PLANS = all_plans()
FIRST_WEEK = ReportPeriod(date(2024, 1, 14))

# Exclude the upsert dry run: it reports on the stored meters and has no full-recompute equivalent.
REPORTS = [
    name
    for name in sql.statement_names()
    if PLANS[name].__module__.endswith(("reports", "accounts", "jobs", "usage"))
    and name != "loc_upsert_dry_run"
]


@pytest.fixture(scope="module")
def kept(spark_as_if_large, messy_dir, tmp_path_factory) -> dict[str, Warehouse]:
    """Load the messy raw logs into two warehouses, via three refreshes and three micro-batches."""
    spark = spark_as_if_large
    input_dir = tmp_path_factory.mktemp("growing")
    refreshed, streamed = (
        Warehouse(spark, str(tmp_path_factory.mktemp("kept")), str(input_dir))
        for _ in range(2)
    )
    for load_no in (1, 2, 3):
        for feed in FEEDS:
            log = pq.read_table(f"{messy_dir}/{feed.raw_table}.parquet")
            pq.write_table(
                log[: len(log) * load_no // 3], input_dir / f"{feed.raw_table}.parquet"
            )
        refresh_warehouse(spark, str(input_dir), refreshed.folder, DEFAULT_PERIOD)
    PLANS["stream_weekly_facts"](spark, streamed)
    return {"refreshed": refreshed, "streamed": streamed}


@pytest.fixture(scope="module")
def reports(spark, kept) -> dict:
    def run_report(name: str):
        warehouse = Warehouse(
            spark, kept["refreshed"].folder, kept["refreshed"].input_dir
        )
        return PLANS[name](spark, warehouse).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in REPORTS}


@pytest.mark.parametrize("name", REPORTS)
def test_incremental_report_matches_full_recompute(reports, messy_dir, name):
    assert_same_rows(reports[name].result(), run_sql(name, messy_dir))


def test_streaming_and_batch_loads_produce_same_tables(kept):
    refreshed, streamed = kept.values()
    assert_same_rows(
        *(
            warehouse.clean_events.read().drop("folder_day")
            for warehouse in kept.values()
        )
    )
    assert_same_rows(streamed.meters.read(), refreshed.meters.read())


@pytest.mark.parametrize("way", ["refreshed", "streamed"])
def test_meters_and_live_facts_require_only_stored_tables(spark, kept, messy_dir, way):
    warehouse = Warehouse(spark, kept[way].folder)
    for name in ("agent_loc", "weekly_facts", "account_monthly_loc"):
        assert_same_rows(PLANS[name](spark, warehouse), run_sql(name, messy_dir))
    live_df = LiveFacts(warehouse).read(DEFAULT_PERIOD).drop("week_start")
    report_df = PLANS["weekly_facts"](spark, warehouse)
    assert_same_rows(live_df.to(report_df.schema.toNullable()), report_df)
    quantile_dfs = [
        PLANS["approx_job_size_quantiles"](spark, source)
        for source in (warehouse, messy_dir)
    ]
    assert_same_rows(*(df.select(df.columns[:3]) for df in quantile_dfs))


def test_meter_with_null_agent_type_is_billed_once(spark, warehouse):
    lines = [
        line("j1,g1,,100,2024-01-08 09:00:00"),
        line("j1,g1,,150,2024-01-09 09:00:00"),
    ]
    for landed_lines in (lines[:1], lines):
        write_inputs(warehouse.input_dir, landed_loc_lines=landed_lines)
        refresh_warehouse(spark, warehouse.input_dir, warehouse.folder, FIRST_WEEK)
    statement_df = PLANS["account_monthly_loc"](spark, warehouse)
    assert collect_rows(statement_df, "agent_type", "jobs", "metered_lines") == [
        (None, 1, 150)
    ]


@pytest.mark.parametrize("earlier", ["agent_loc", "warehouse_refresh"])
def test_refresh_includes_stored_meters_added_after_earlier_run(
    spark, warehouse, earlier
):
    events = [event("2024-01-08", job="old")]
    readings = [reading("2024-01-08", 5)]
    write_inputs(warehouse.input_dir, raw_agent_events=events, raw_agent_loc=readings)
    PLANS[earlier](spark, warehouse)
    stored_row = {
        "job_id": "old",
        "agent_type": "transformation",
        "metered_amount": 7000,
    }
    write_inputs(warehouse.input_dir, stored_agent_loc=[stored_row])
    review_df = refresh_warehouse(
        spark, warehouse.input_dir, warehouse.folder, FIRST_WEEK
    )
    assert collect_values(review_df.where("metric_type = 'loc'"), "t1w") == [7]


def corrupt_files(folder: str, pattern: str) -> None:
    """Overwrite the matching files with invalid bytes so that any job reading them fails."""
    files = list(Path(folder).glob(pattern))
    assert files
    for path in files:
        path.write_bytes(b"spoiled")


def test_refresh_without_new_data_does_not_read_stored_events(spark, warehouse):
    write_inputs(warehouse.input_dir, raw_agent_events=[event("2024-01-08", "started")])
    refresh = partial(
        refresh_warehouse, spark, warehouse.input_dir, warehouse.folder, FIRST_WEEK
    )
    expected = collect_rows(refresh())
    for name in ("agent_events_clean", "live_week_members"):
        corrupt_files(warehouse.folder, f"{name}/**/*.parquet")
    assert collect_rows(refresh()) == expected


def test_batch_reads_only_affected_day_and_week_partitions(spark, warehouse, configure):
    configure({tuning.MIN_DAY_ROWS: 1})
    facts = LiveFacts(warehouse)

    def ingest_batch(events: list[dict], readings: list[dict], label: str) -> None:
        load_clean_events(raw_events(spark, *events), warehouse.clean_events)
        facts.meters.update(raw_loc(spark, *readings), label)
        facts.catch_up()

    initial = [
        event("2024-01-08"),
        event("2024-01-15", job="other"),
        event("2024-01-22"),
    ]
    ingest_batch(
        initial, [reading("2024-01-08", 10), reading("2024-01-08", 1, "other")], "first"
    )
    for day in (20240108, 20240115):
        corrupt_files(
            warehouse.folder, f"agent_events_clean/*/folder_day={day}/*.parquet"
        )
    corrupt_files(warehouse.folder, "live_week_members/*/folder_week=202402/*.parquet")
    incoming = [
        event("2024-01-22", raw_event_id=4),
        event("2024-01-22 09:00", raw_event_id=5),
    ]
    ingest_batch(incoming, [reading("2024-01-22", 20, raw_loc_id=3)], "second")
    report_df = facts.read(ReportPeriod(date(2024, 1, 28)))
    assert collect_values(report_df, "loc_transformed", "week_id") == [20, 1, 40]


def test_micro_batch_lists_each_table_once(spark, warehouse, monkeypatch):
    listed_paths = []
    list_subfolders = tables.finished_subfolders

    def record_listing(session, path: str) -> list[str]:
        listed_paths.append(path)
        return list_subfolders(session, path)

    monkeypatch.setattr(tables, "finished_subfolders", record_listing)
    logs = {
        "raw_event_id": raw_events(spark, event("2024-01-08")),
        "raw_loc_id": raw_loc(spark, reading("2024-01-08", 1)),
    }
    backfill_stream(logs, partial(facts_stream, facts=LiveFacts(warehouse)), batches=1)
    assert len(listed_paths) == len(set(listed_paths)) > 3


def test_daily_sketches_process_only_new_rows(spark, warehouse):
    sketches = DailySketches(warehouse)
    rows = [event("2024-01-07"), event("2024-01-08"), event("2024-01-08", account="a2")]
    for count in (2, 3, 3):
        write_inputs(warehouse.input_dir, raw_agent_events=rows[:count])
        rolling_df = PLANS["approx_rolling_active_accounts"](
            spark, warehouse, period=FIRST_WEEK
        )
    assert collect_values(sketches.table.added_since(1), "full_date") == [
        date(2024, 1, 8)
    ]
    assert collect_values(rolling_df, "accounts_7d", "full_date") == [1] + [2] * 6


def test_archiving_preserves_rows_and_results_across_interruptions(spark, warehouse):
    ingest_times = ["2024-06-01", "2024-12-31 23:59:59.999999", "2025-01-01", None]
    events = [event("2024-01-08", ingested=ts, error=ts) for ts in ingest_times]
    readings = [
        reading(f"2024-01-0{9 - i}", i, None, ts) for i, ts in enumerate(ingest_times)
    ]
    write_inputs(warehouse.input_dir, raw_agent_events=events, raw_agent_loc=readings)
    original_dfs = {feed: warehouse.raw_rows(feed) for feed in FEEDS}
    for failing_table, cutoff in (
        ("retained_events", date(2024, 7, 1)),
        ("retained_loc", date(2025, 1, 1)),
    ):
        with pytest.raises(Interrupted), interrupt_write(failing_table):
            archive_raw_logs(warehouse, cutoff)
    for _ in range(2):
        archive_raw_logs(warehouse, date(2025, 1, 1))

    for feed, expected_ids in ((EVENT_FEED, [3, 4]), (LOC_FEED, [1, 3, 4])):
        retained_df = warehouse.raw_rows(feed)
        assert collect_values(retained_df, feed.raw_id) == expected_ids
        assert_same_rows(
            retained_df.union(warehouse.archived_rows(feed).read()), original_dfs[feed]
        )
    assert_same_rows(
        *map(latest_readings, (warehouse.raw_rows(LOC_FEED), original_dfs[LOC_FEED]))
    )
    load_clean_events(warehouse.raw_rows(EVENT_FEED), warehouse.clean_events)
    assert collect_values(warehouse.clean_events.read(), "raw_event_id") == [1]


def test_raw_ids_are_not_reused_after_all_rows_are_archived(spark, warehouse):
    old_event = event("2024-01-08", ingested="2024-01-08", raw_event_id=50)
    write_inputs(warehouse.input_dir, raw_agent_events=[old_event])
    archive_raw_logs(warehouse, date(2025, 1, 1))
    new_line = line('{"event_timestamp": "2024-01-09 09:00:00"}')
    write_inputs(warehouse.input_dir, landed_event_lines=[new_line])
    PLANS["land_raw_agent_events"](spark, warehouse)
    assert collect_values(warehouse.raw_rows(EVENT_FEED), "raw_event_id") == [51]
