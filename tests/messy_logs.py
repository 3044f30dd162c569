"""Generate a small input dataset with frequent data quality issues of every kind.

All data is synthetic, including the malformed lines. IDs and timestamps are sampled from small
pools, so ties and duplicate keys are common. The data is skewed: one job has a third of the events.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.building import LONG_MAX, parse_timestamp, write_inputs

# Timestamps at business rule boundaries and daylight saving transitions.
BOUNDARY_TIMESTAMPS = """
    1970-01-01 2020-01-01 2023-12-01 2023-12-31 2024-01-01 2024-01-07 2024-03-01 2024-03-10T02:30
    2024-11-03T01:30 2024-12-29 2025-01-01 2025-01-05 2025-07-01 2026-01-01 2026-01-04 2026-01-25
    2026-02-21 2026-02-22 2026-02-28 2036-01-01
""".split()
TIMESTAMP_OFFSETS = [
    timedelta(microseconds=micros)
    for micros in (-1, 0, 0, 0, 1, 999_999, 3_600_000_000)
]
DELAYS = [timedelta(hours=hours) for hours in (-3, 0, 0, 1, 24, 24, 168, 192, 2000)]

ACCOUNTS = [None, "", "g1", "000000000042", "42", "0000-0000-0042", "～", "\U0001f600"]
ACCOUNTS += [f"{number:012d}" for number in range(100, 112)]
GUID = "00000000-aaaa-4bbb-8ccc-0000000000ff"
JOBS = [None, None, "", GUID, GUID.upper(), *(f"job-{number}" for number in range(90))]
AGENTS = [None, "", GUID, "g1", "g2", "g3"]
STATUSES = [
    None,
    "",
    " Creating ",
    "START",
    "running",
    "running\t",
    "stopping",
    "failed",
    "Échec",
]
STATUSES += ["completed", "Completed ", "waiting"]
AGENT_TYPES = [
    None,
    "",
    " ",
    "analysis",
    "ANALYSIS",
    "anaylsis",
    "Übersetzung",
    "analysis ",
]
AGENT_TYPES += ["transformation", "transformation", " Transfomration ", "tranformation"]
EVENT_NAMES = [
    None,
    "",
    "job created",
    "job_started",
    "Job Start",
    "STARTED",
    " started",
    "job started",
]
EVENT_NAMES += [
    "job_finished",
    "Job Complete",
    "completed",
    "completed ",
    "completed\t",
    "progress",
]
EVENT_NAMES += [
    "analysis_started",
    "analysis_completed",
    "transformation_started",
    "job_completed",
]
EVENT_NAMES += ["Transformation_Completed"]
ERRORS = [None] * 12
ERRORS += ["", "Timeout after 30s", "step 4a timed out", " OOM at 512MB\n\tat x.y(Z:1)"]
FILES = [None, *(f"landing/{number}.jsonl" for number in range(25))]
AMOUNTS = [None, 0, -40, 50, 1249, 1250, 7000, 394_500_005_304, LONG_MAX, -LONG_MAX - 1]

BAD_EVENT_LINES = [
    None,
    "",
    "plain text",
    "[]",
    "null",
    '[{"event_timestamp": "2025-01-01 00:00:00"}]',
    '{"event_timestamp": "2025-01-01 00:00:00"',
    '{"event_timestamp": "2025-01-01 00:00:00"} {}',
    '{"event_timestamp": "2025-02-30 00:00:00"}',
    '{"event_timestamp": "2025-01-01 00:00:00Z"}',
    "{}",
    json.dumps({"event_timestamp": "2025-01-01 00:00:00", "account_id": "9" * 21}),
]
BAD_LOC_LINES = [
    None,
    "",
    "j,g,analysis,5",
    "j,g,analysis,5,2025-01-01 00:00:00,",
    "j,g,analysis,5,",
    "j,g,analysis,5.0,2025-01-01 00:00:00",
    f"j,g,analysis,{LONG_MAX + 1},2025-01-01 00:00:00",
    f"{'j' * 51},g,analysis,5,2025-01-01 00:00:00",
]


class _RandomLogGenerator(Random):
    def instant(self, job_id: str | None) -> datetime:
        """Return a timestamp near a boundary, usually a fixed one per job except the skewed job."""
        use_job_boundary = job_id != "standing" and self.random() < 0.85
        boundary = parse_timestamp(
            (Random(str(job_id)) if use_job_boundary else self).choice(
                BOUNDARY_TIMESTAMPS
            )
        )
        return (
            boundary
            + self.choice(TIMESTAMP_OFFSETS)
            + timedelta(days=self.choice((0, 0, 0, 1, -7, 7, 14, 21)))
        )

    def delivery(self) -> dict:
        job_id = "standing" if self.random() < 1 / 3 else self.choice(JOBS)
        timestamp = self.instant(job_id)
        return {
            "job_id": job_id,
            "agent_id": self.choice(AGENTS),
            "agent_type": self.choice(AGENT_TYPES),
            "event_timestamp": timestamp,
            "ingested_at": (
                timestamp + self.choice(DELAYS) if self.random() < 0.95 else None
            ),
            "source_file": self.choice(FILES),
        }

    def event(self) -> dict:
        return self.delivery() | {
            "account_id": self.choice(ACCOUNTS),
            "job_status": self.choice(STATUSES),
            "job_event_name": self.choice(EVENT_NAMES),
            "error": self.choice(ERRORS),
        }

    def copy_of(self, original: dict) -> dict:
        name = original["job_event_name"]
        name_variants = (
            [name]
            if name is None
            else [name, name.upper(), f"{name} ", name.strip(" ")]
        )
        key_fields = {
            column: original[column]
            for column in ("event_timestamp", "job_id", "agent_id")
        }
        return (
            self.event() | key_fields | {"job_event_name": self.choice(name_variants)}
        )

    def reading(self) -> dict:
        amount = (
            self.choice(AMOUNTS) if self.random() < 0.25 else self.randrange(1, 9000)
        )
        return self.delivery() | {"metered_amount": amount}

    def stored(self) -> dict:
        return {
            "job_id": self.choice([*JOBS[:30], "retired"]),
            "agent_id": self.choice(AGENTS),
            "agent_type": self.choice(
                [None, "analysis", "transformation", "Transformation"]
            ),
            "metered_amount": self.randrange(9000),
            "event_date": date(2030, 5, 6),
            "date_key": 20300506,
        }

    def lines(self, texts: list[str | None]) -> list[dict]:
        return [
            {
                "source_file": self.choice([*FILES[1:], "x" * 256]),
                "line_no": self.randint(1, 30),
                "arrived_at": parse_timestamp(self.choice(BOUNDARY_TIMESTAMPS)),
                "line": text,
            }
            for text in self.sample(texts, len(texts))
        ]


def _to_json_line(row: dict) -> str:
    fields = {name: value for name, value in row.items() if value is not None}
    return json.dumps(fields, default=str)


def _to_csv_line(row: dict) -> str:
    fields = ("job_id", "agent_id", "agent_type", "metered_amount", "event_timestamp")
    job_id, agent_id, agent_type, amount, timestamp = (
        "" if row[name] is None else row[name] for name in fields
    )
    return f'{job_id},"{agent_id}",{agent_type},{amount},{timestamp}'


def write(folder: Path, seed: int = 1) -> str:
    """Write all five input tables into `folder`, and return its path."""
    generator = _RandomLogGenerator(seed)
    events = [generator.event() for _ in range(1500)]
    events += [generator.copy_of(generator.choice(events)) for _ in range(300)]
    hot_key_event = events[0] | {
        "job_id": "standing",
        "agent_id": "g1",
        "job_event_name": "started",
    }
    events += [generator.copy_of(hot_key_event) for _ in range(200)]
    events += [
        generator.event() | {"account_id": "loner", "agent_id": agent_id}
        for agent_id in (None, "own")
    ]
    generator.shuffle(events)
    readings = [generator.reading() for _ in range(900)]
    late_events = [
        generator.choice([generator.event(), generator.copy_of(row)])
        for row in events[:150]
    ]
    late_readings = [
        row | {"metered_amount": generator.randrange(9000)} for row in readings[:150]
    ]
    return write_inputs(
        folder,
        raw_agent_events=events,
        raw_agent_loc=readings,
        stored_agent_loc=[generator.stored() for _ in range(60)] * 2,
        landed_event_lines=generator.lines(
            [*map(_to_json_line, late_events * 2), *BAD_EVENT_LINES]
        ),
        landed_loc_lines=generator.lines(
            [*map(_to_csv_line, late_readings), *BAD_LOC_LINES * 2]
        ),
    )
