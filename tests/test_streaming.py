"""Test that streams match batch results across micro-batch boundaries, restarts and compactions."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    parse_timestamp,
    event,
    create_landed_df,
    line,
    raw_events,
    raw_loc,
    reading,
    write_inputs,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql, collect_values
from tests.interrupting import interrupt_write
from weekledger.period import ReportPeriod
from weekledger.plans import streams
from weekledger.sources import schemas
from weekledger.sources.inputs import read_input
from weekledger.streaming import jobs, views
from weekledger.streaming.facts import LiveFacts
from weekledger.streaming.runner import StreamJob, read_parquet_stream, backfill_stream
from weekledger.warehouse.events import compact_clean_events, load_clean_events
from weekledger.warehouse.feeds import EVENT_FEED
from weekledger.warehouse.landing import land_feed


class FileStreamSource:
    """A streaming source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def deliver(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(self.folder)


@pytest.fixture
def events(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "events", schemas.RAW_EVENTS)


@pytest.fixture
def readings(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "readings", schemas.RAW_LOC)


def _crash_after_write(job: StreamJob, table_name: str) -> None:
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        with interrupt_write(table_name, after_it=True):
            job.catch_up()


def test_views_match_reference_sql_across_micro_batches_and_compaction(
    spark, warehouse, messy_dir
):
    view_classes = {
        "stream_job_state": views.JobStates,
        "stream_error_windows": views.ErrorWindows,
        "stream_late_events": views.LateArrivals,
        "stream_completion_deadlines": views.CompletionDeadlines,
    }
    live_views = [
        view_cls(warehouse, compact_after=2) for view_cls in view_classes.values()
    ]
    job_factory = partial(jobs.event_stream, warehouse=warehouse, views=live_views)
    backfill_stream(
        {"raw_event_id": read_input(spark, messy_dir, "raw_agent_events")},
        job_factory,
        batches=4,
    )
    for view, statement_name in zip(live_views, view_classes):
        assert_same_rows(view.read(), run_sql(statement_name, messy_dir))


def test_batch_replayed_after_crashes_is_counted_once(spark, warehouse, events):
    view = views.LateArrivals(warehouse)
    job = jobs.event_stream(events.stream, warehouse, [view])
    events.deliver(
        raw_events(
            spark,
            event("2024-01-13", job=None, ingested="2024-01-14"),
            event("2024-01-13", ingested="2024-01-13 23:59:59"),
            event("2024-01-13", ingested="2024-06-01"),
        )
    )
    for table_name in ("agent_events_clean", "late_events", view.name):
        _crash_after_write(job, table_name)
    job.catch_up()
    assert collect_rows(view.read()) == [
        (date(2024, 1, 7), 1, 1, parse_timestamp("2024-01-14"))
    ]
    assert collect_values(view.late_events.read(), "raw_event_id") == [1]


def test_late_arriving_completion_corrects_missed_deadline(spark, warehouse, events):
    view = views.CompletionDeadlines(warehouse)

    def process_batch(*rows: dict) -> list[tuple]:
        events.deliver(raw_events(spark, *rows))
        jobs.event_stream(events.stream, warehouse, [view]).catch_up()
        return collect_rows(view.read(), "raw_event_id", "seconds", "missed")

    start_events = event("2024-01-31 11:59:59.9", "started"), event(
        "2024-01-31 12:00", "started"
    )
    assert process_batch(*start_events) == [(1, None, True), (2, None, True)]
    completion_event = event("2024-02-01 12:00", "completed", raw_event_id=3)
    assert process_batch(completion_event) == [(1, None, True), (2, 86400, False)]


def test_new_reading_updates_every_week_of_its_job(spark, warehouse, events, readings):
    facts = LiveFacts(warehouse, compact_after=1)
    job = jobs.facts_stream(events.stream, readings.stream, facts)

    def refresh_weekly_facts() -> list[tuple]:
        job.catch_up()
        weekly_df = facts.read(ReportPeriod(date(2024, 1, 21)))
        return collect_rows(weekly_df, "week_id", "jobs_started", "loc_transformed")

    readings.deliver(raw_loc(spark, reading("2024-01-08", 10)))
    assert refresh_weekly_facts() == [(202401, 0, 0), (202402, 0, 0)]
    events.deliver(
        raw_events(spark, event("2024-01-08", "started"), event("2024-01-15"))
    )
    assert refresh_weekly_facts() == [(202401, 1, 10), (202402, 0, 10)]

    events.deliver(raw_events(spark, event("2024-01-09", "started", raw_event_id=3)))
    readings.deliver(raw_loc(spark, reading("2024-03-01", 25, raw_loc_id=2)))
    for table_name in ("agent_loc", "live_weekly_facts"):
        _crash_after_write(job, table_name)
    assert refresh_weekly_facts() == [(202401, 1, 50), (202402, 0, 25)]


def test_out_of_order_reading_does_not_overwrite_latest(spark, warehouse, readings):
    for raw_loc_id, (day, agent_id) in enumerate([(2, None), (3, "g2"), (1, "g3")]):
        record = reading(
            f"2024-01-0{day}", day, agent_id=agent_id, raw_loc_id=raw_loc_id
        )
        readings.deliver(raw_loc(spark, record))
        jobs.loc_stream(readings.stream, warehouse).catch_up()
    latest_df = warehouse.meters.under_first_agent()
    assert collect_rows(latest_df, "agent_id", "metered_amount") == [(None, 3)]


def test_malformed_lines_are_quarantined_once_without_failing_stream(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "lines", schemas.LANDED_LINES)
    # The truncated JSON line is synthetic test data.
    source.deliver(
        create_landed_df(
            spark, line('{"job_'), line('{"event_timestamp": "2024-01-08 09:00:00"}')
        )
    )
    job = jobs.landing_stream(source.stream, warehouse)
    _crash_after_write(job, "quarantined_events")
    job.catch_up()
    assert collect_values(warehouse.quarantine(EVENT_FEED).read(), "reject_reason") == [
        "malformed"
    ]
    assert collect_values(warehouse.clean_events.read(), "raw_event_id") == [2]


def test_text_files_are_ingested_once_across_streaming_and_batch_loads(warehouse):
    feed_dir = Path(warehouse.input_dir, EVENT_FEED.name)
    feed_dir.mkdir()
    job = jobs.text_file_stream(str(feed_dir), warehouse)
    null_key_line = '{"event_timestamp": "2024-01-08 09:00:00"}\n'
    (feed_dir / "1.jsonl").write_text(null_key_line)
    land_feed(EVENT_FEED, warehouse)
    (feed_dir / "2.jsonl").write_text(null_key_line * 2)
    (feed_dir / "_unfinished.jsonl").write_text(null_key_line)
    _crash_after_write(job, EVENT_FEED.lines_table)
    job.catch_up()
    land_feed(EVENT_FEED, warehouse)
    assert collect_values(warehouse.collected_lines(EVENT_FEED).read(), "line_no") == [
        1,
        1,
        2,
    ]
    assert collect_values(warehouse.clean_events.read(), "raw_event_id") == [1, 2, 3]


def test_view_catches_up_on_existing_and_new_batch_loads(spark, warehouse):
    table = warehouse.clean_events
    view = views.JobStates(warehouse)
    load_clean_events(
        raw_events(spark, event("2024-01-09", job_status="failed")), table
    )
    view.catch_up()
    load_clean_events(raw_events(spark, event("2024-01-08", raw_event_id=2)), table)
    compact_clean_events(table)
    for _ in range(2):
        view.catch_up()
    assert collect_rows(view.read(), "job_status", "events") == [("failed", 2)]


def test_load_monitor_recovers_state_after_crash(spark, warehouse, events, readings):
    job = jobs.load_monitor(events.stream, readings.stream, warehouse)
    batch_df = raw_events(spark, event("2024-01-08", ingested="2024-01-20"))
    events.deliver(batch_df)
    _crash_after_write(job, "live_load_counts")
    events.deliver(batch_df)
    job.catch_up()
    counts_df = warehouse.load_counts.read()
    assert collect_rows(counts_df, "feed", "raw_rows", "after_week_close") == [
        ("events", 2, 2)
    ]


def test_running_query_processes_new_files(spark, warehouse, events):
    query = jobs.event_stream(events.stream, warehouse).start(every="100 milliseconds")
    try:
        events.deliver(raw_events(spark, event("2024-01-08")))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.clean_events.read().count() == 1


def test_backfill_is_idempotent_and_cleans_up_scratch_files(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    lines = [line(None), line('{"event_timestamp": "2024-01-08 09:00:00"}')]
    write_inputs(warehouse.input_dir, landed_event_lines=lines)
    for _ in range(2):
        assert streams.stream_landed_events(spark, warehouse).count() == 1
    assert warehouse.quarantine(EVENT_FEED).read().count() == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
