"""Tests for validating and landing the event and LOC feeds. The invalid lines are synthetic."""

import json

import pytest

from tests.building import (
    LONG_MAX,
    parse_timestamp,
    event,
    create_landed_df,
    line,
    write_inputs,
)
from tests.comparing import collect_rows, collect_values
from tests.interrupting import Interrupted, interrupt_write
from weekledger.warehouse.feeds import EVENT_FEED, LOC_FEED, validate_lines
from weekledger.warehouse.landing import land_lines

NOON = "2026-01-05 12:00:00"


def _event_json(**fields) -> str:
    return json.dumps({"event_timestamp": NOON, **fields}, ensure_ascii=False)


EVENT_REJECT_REASONS = {
    _event_json(): None,
    f"  {_event_json()}\r": None,
    _event_json(extra={"nested": [1]}, _seal="x"): None,
    _event_json(event_timestamp="2024-02-29T23:59:59.999999"): None,
    _event_json(account_id="\U0001f600" * 20, error="x" * 50_000): None,
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "42": "malformed",
    '""': "malformed",
    "[" * 5000: "malformed",
    _event_json()[:-1]: "malformed",
    f"[{_event_json()}]": "malformed",
    f"{_event_json()} trailing": "malformed",
    f"{_event_json()},{_event_json()}": "malformed",
    f"{_event_json()}]": "malformed",
    _event_json().replace('"', "'"): "malformed",
    "{}": "bad_timestamp",
    _event_json(event_timestamp=None, job_id="j" * 51): "bad_timestamp",
    _event_json(event_timestamp="2026-01-05"): "bad_timestamp",
    _event_json(event_timestamp="2025-02-29 00:00:00"): "bad_timestamp",
    _event_json(event_timestamp="2026-01-05 24:00:00"): "bad_timestamp",
    _event_json(event_timestamp="2026-01-05 23:59:60"): "bad_timestamp",
    _event_json(event_timestamp=f"{NOON}.1234567"): "bad_timestamp",
    _event_json(event_timestamp=f"{NOON}+01:00"): "bad_timestamp",
    _event_json(event_timestamp=f"{NOON}\n"): "bad_timestamp",
    _event_json(account_id="1" * 21): "too_long",
    _event_json(job_status=" " * 51): "too_long",
    _event_json(job_event_name="n" * 101): "too_long",
}

LOC_REJECT_REASONS = {
    f"j,g,analysis,{LONG_MAX},{NOON}": None,
    f"#j,g,analysis,{-LONG_MAX - 1},{NOON}": None,
    f"j,g,analysis,{'0' * 30}7,{NOON}": None,
    f',"",,"","{NOON}"': None,
    f"\0j,g,analysis,5,{NOON}": None,
    None: "malformed",
    "": "malformed",
    "   ": "malformed",
    "," * 30_000: "malformed",
    f"j,g,5,{NOON}": "malformed",
    f"j,g,analysis,5,{NOON},": "malformed",
    ",,,,": "bad_timestamp",
    f"j,g,analysis,many, {NOON}": "bad_timestamp",
    f"j,g,analysis,+5,{NOON}": "bad_amount",
    f"j,g,analysis, 5,{NOON}": "bad_amount",
    f"j,g,analysis,٥,{NOON}": "bad_amount",
    f"{'j' * 51},g,analysis,{LONG_MAX + 1},{NOON}": "bad_amount",
    f"j,g,{'t' * 51},5,{NOON}": "too_long",
    '"' + ',""' * 30_000 + f'",g,analysis,5,{NOON}': "too_long",
}


@pytest.mark.parametrize(
    ("feed", "verdicts"),
    [(EVENT_FEED, EVENT_REJECT_REASONS), (LOC_FEED, LOC_REJECT_REASONS)],
)
def test_validation_assigns_first_matching_reject_reason(spark, feed, verdicts):
    rows = validate_lines(create_landed_df(spark, *map(line, verdicts)), feed).collect()
    assert {row.line: row.reject_reason for row in rows} == verdicts
    assert all(
        row[name] is None for row in rows if row.reject_reason for name in feed.fields
    )


def test_json_field_values_are_preserved(spark):
    lines_df = create_landed_df(
        spark, line(_event_json(account_id=42, job_id="", job_status=" Start\t"))
    )
    assert collect_rows(validate_lines(lines_df, EVENT_FEED), *EVENT_FEED.fields) == [
        ("42", "", None, " Start\t", None, parse_timestamp(NOON), None, None)
    ]


def test_csv_fields_are_unquoted_and_headers_skipped(spark):
    lines_df = create_landed_df(
        spark, line("anything", line_no=1), line(f'"a,""b""\\","", Analysis ,-3,{NOON}')
    )
    assert collect_rows(validate_lines(lines_df, LOC_FEED), *LOC_FEED.fields) == [
        ('a,"b"\\', None, " Analysis ", -3, parse_timestamp(NOON))
    ]


def test_landed_rows_continue_raw_id_sequence_in_line_order(spark, warehouse):
    write_inputs(
        warehouse.input_dir, raw_agent_events=[event(NOON, job="old", raw_event_id=900)]
    )
    initial = [
        line(_event_json(job_id="second"), line_id=7),
        line(_event_json(job_id="first"), line_id=5),
    ]
    land_lines(create_landed_df(spark, *initial), EVENT_FEED, warehouse)
    land_lines(create_landed_df(spark, *initial), EVENT_FEED, warehouse)
    land_lines(
        create_landed_df(spark, *initial, line(_event_json(job_id="third"), line_id=6)),
        EVENT_FEED,
        warehouse,
    )
    raw_df = warehouse.raw_rows(EVENT_FEED)
    assert collect_values(raw_df, "job_id", "raw_event_id") == [
        "old",
        "first",
        "second",
        "third",
    ]
    assert len(set(collect_values(raw_df, "raw_event_id"))) == 4


def test_retry_after_partial_write_does_not_lose_or_duplicate_rows(spark, warehouse):
    lines_df = create_landed_df(spark, line(_event_json()), line("cut off {"))
    with pytest.raises(Interrupted), interrupt_write("quarantined_events"):
        land_lines(lines_df, EVENT_FEED, warehouse)
    for _ in range(2):
        land_lines(lines_df, EVENT_FEED, warehouse)
    assert collect_rows(
        warehouse.raw_rows(EVENT_FEED), "ingested_at", "source_file"
    ) == [(parse_timestamp("2026-01-05 10:00"), "one.txt")]
    quarantined_df = warehouse.quarantine(EVENT_FEED).read()
    assert collect_rows(quarantined_df, "line", "reject_reason") == [
        ("cut off {", "malformed")
    ]
