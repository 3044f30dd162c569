"""Tests that pattern detection jobs find injected patterns with few false positives."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    create_clean_events_df,
    event,
    create_df,
    create_latest_readings_df,
    raw_events,
    reading,
)
from tests.comparing import collect_rows, sql_rows, collect_values
from weekledger.analytics import errors, stages
from weekledger.audits import ids
from weekledger.models import anomalies, causes
from weekledger.operators import similarity
from weekledger.operators.components import component_roots
from weekledger.period import ReportPeriod
from weekledger.plans import models

# Synthetic error messages keyed by true cause. The first three causes are defined in the glossary.
MESSAGES = {
    "timeout": [
        "Timeout after 30 s waiting for module alpha",
        "step 7f timed out after 100 ms\n\tat heap.Parser.run(Parser.src:12)",
        "Zeitüberschreitung im Modul beta nach 5 s",
        "lease 12 expired: LockTimeoutError",
    ],
    "out of memory": [
        "内存不足",
        "build failed"
        + "\n\tat a.B.run(B.src:1)" * 3000
        + "\nCaused by: OutOfMemoryError",
    ],
    "no message": ["", " \n"],
    "licence": [
        "licence seat 4 has been revoked",
        "licence seat 9 has been revoked by admin",
        "your licence seat has been revoked",
    ],
    "disk": [
        "disk /dev/sda1 is full",
        "scratch disk is full",
        "Festplatte ist voll",
        "disque plein",
        "Kein Speicherplatz mehr",
    ],
    "save": ["Fehler beim Speichern der Datei", "could not save the file"],
    "quotation": ["unterminated quotation mark"],
    "user": ["user not found", "Benutzer nicht gefunden", "未找到用户"],
}


def test_errors_are_grouped_by_true_cause(spark):
    texts = [text for messages in MESSAGES.values() for text in messages]
    events_df = create_clean_events_df(
        spark, *[event("2024-01-08", job=None, error=text) for text in [*texts, None]]
    )
    texts_by_cause = defaultdict(list)
    for event_id, cause in collect_rows(
        causes.label_errors(events_df), "raw_event_id", "cause"
    ):
        texts_by_cause[cause].append(texts[event_id - 1])
    assert list(texts_by_cause.values()) == list(MESSAGES.values())
    assert list(texts_by_cause)[:3] == list(MESSAGES)[:3]


def test_unknown_messages_cluster_by_similarity_and_cooccurrence(spark):
    rng, true_labels, events = Random(1), [], []

    def generate_word() -> str:
        return "".join(rng.choices("ghijklmnopqrstuvwxyz", k=7))

    for cause in range(30):
        base_words = ["worker", "halted", *(generate_word() for _ in range(4))]
        translation = f"{generate_word()} {generate_word()}"
        for job in range(4):
            variant = " ".join(rng.sample([*base_words, generate_word()], 7))
            for hour, text in enumerate((" ".join(base_words), translation, variant)):
                events.append(
                    event(f"2024-01-08 0{hour}:00", job=f"{cause}-{job}", error=text)
                )
                true_labels.append(cause)
        events.append(
            event(f"2024-01-08 10:{cause:02}", job="standing", error=translation)
        )
        true_labels.append(cause)

    def get_cluster_pairs(labels: list) -> set[tuple]:
        return {
            (a, b)
            for a, b in combinations(range(len(labels)), 2)
            if labels[a] == labels[b]
        }

    labelled_df = causes.label_errors(
        create_clean_events_df(spark, *events), glossary={}
    )
    predicted = get_cluster_pairs(collect_values(labelled_df, "cause", "raw_event_id"))
    expected = get_cluster_pairs(true_labels)
    assert (
        len(predicted & expected) / len(predicted) > 0.99
        and len(predicted & expected) / len(expected) > 0.99
    )


def test_cooccurring_messages_cluster_after_frequent_first_error_and_in_any_order(
    spark,
):
    # Synthetic error messages.
    frequent = "zorp"
    second = "quill snapped"
    third = "vorn wilted"
    left = "glim"
    right = "thrum"
    error_sequences = [[frequent, second, third]] * 3 + [[frequent]] * 7
    error_sequences += [[left, right], [right, left]] * 4 + [[left], [right]] * 2
    events = [
        event(f"2024-01-08 0{hour}:00", job=f"j{job}", error=text)
        for job, texts in enumerate(error_sequences)
        for hour, text in enumerate(texts)
    ]
    clusters = defaultdict(set)
    for row in causes.label_errors(
        create_clean_events_df(spark, *events), glossary={}
    ).collect():
        clusters[row.cause].add(row.wording)
    assert sorted(map(sorted, clusters.values())) == [
        [left, right],
        [second, third],
        [frequent],
    ]


def test_chunked_similarity_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CHUNK_TEXTS", 4)
    rng = Random(2)
    token_sets = {
        frozenset(rng.sample("abcdefghijklmnopqrstuvwxyz", 4)) for _ in range(90)
    }
    texts = {tokens: " ".join(tokens) for tokens in token_sets}
    pairs = combinations(token_sets, 2)
    similar_pairs = [
        (texts[a], texts[b]) for a, b in pairs if len(a & b) >= len(a | b) / 2
    ]
    links_df = similarity.similarity_links(
        create_df(spark, "text string", zip(texts.values()))
    )
    expected_df = create_df(spark, "one string, other string", similar_pairs)
    assert similar_pairs and collect_rows(component_roots(links_df)) == collect_rows(
        component_roots(expected_df)
    )


def test_variable_tokens_are_masked(spark):
    texts = [
        f"Timeout waiting for module {name}" for name in ("alpha", "beta", "gamma")
    ]
    events_df = create_clean_events_df(
        spark, *[event("2024-01-08", job=None, error=text) for text in texts]
    )
    templates = collect_values(causes.label_errors(events_df), "wording")
    assert set(templates) == {"timeout waiting for module *"}


def test_every_error_has_exactly_one_cause(spark, messy_dir):
    clusters_df = models.error_cause_clusters(spark, messy_dir)
    weekly_df = clusters_df.groupBy("week_start").agg(F.sum("errors"))
    assert collect_rows(weekly_df) == sql_rows("weekly_error_counts", messy_dir)


def test_anomaly_detection_flags_incidents_but_not_trend_seasonality_or_rare_types(
    spark,
):
    rng = np.random.default_rng(1)
    events = []
    readings = []
    outage_day = date(2025, 3, 12)
    spike_day = date(2025, 6, 8)
    outlier_day = date(2025, 9, 1)
    for offset in range(1090):
        day = date(2023, 1, 8) + timedelta(days=offset)
        job_rate = (25 + offset / 50) * (0.3 if day.isoweekday() > 5 else 1)
        is_thanksgiving = (day.month, day.isoweekday()) == (
            11,
            4,
        ) and 22 <= day.day <= 28
        is_holiday = is_thanksgiving or (day.month, day.day) == (12, 25)
        job_rate *= {outage_day: 0, spike_day: 5}.get(day, 0.1 if is_holiday else 1)
        agent_types = ["analysis"] * rng.poisson(job_rate) + ["rare"] * rng.poisson(0.1)
        agent_types += ["scheduled"] * 20
        for index, agent_type in enumerate(agent_types):
            job = {"job": f"{day}-{index}", "agent_type": agent_type}
            lines = (
                10**11
                if (day, index) == (outlier_day, 0)
                else int(rng.lognormal(8, 0.6))
            )
            events.append(event(str(day), "started", account=None, **job))
            readings.append(reading(str(day), lines, **job))

    input_dfs = create_clean_events_df(spark, *events), create_latest_readings_df(
        spark, *readings
    )
    anomalies_df = anomalies.detect_anomalies(
        *input_dfs, ReportPeriod(date(2026, 1, 1))
    )
    assert collect_rows(
        anomalies_df, "full_date", "metric_type", "agent_type", "direction"
    ) == [
        (outage_day, "job_started", "analysis", "drop"),
        (outage_day, "loc", "analysis", "drop"),
        (spike_day, "job_started", "analysis", "spike"),
        (spike_day, "loc", "analysis", "spike"),
        (outlier_day, "loc", "analysis", "spike"),
    ]
    recent_df = anomalies.detect_anomalies(
        *input_dfs, ReportPeriod(date(2026, 1, 1), first_week_id=202530)
    )
    assert collect_rows(recent_df) == collect_rows(anomalies_df)[-1:]


def test_scorecard_flags_only_the_faulty_agent(spark):
    rng = Random(1)
    error_rates = {f"g{index}": 0.05 for index in range(20)} | {"faulty": 0.3}
    rows = [
        event(
            "2024-01-08",
            job=None,
            agent_id=agent,
            error="" if rng.random() < rate else None,
        )
        for agent, rate in [*error_rates.items()] * 100
    ]
    rows.append(event("2024-01-08", agent_id="unlucky once", error=""))
    rows.append(event("2024-01-08", agent_id="peerless", agent_type="rare", error=""))
    flagged_df = errors.build_agent_scorecard(
        create_clean_events_df(spark, *rows)
    ).where("is_suspect")
    assert collect_values(flagged_df, "agent_id") == ["faulty"]


def test_id_variants_map_to_canonical_id(spark):
    raw_ids = ["000000000042", "42", "0000-0000-0042", "1234567890123", "n/a", "", None]
    variants_df = ids.find_id_variants(
        raw_events(spark, *[event("2024-01-08", account=raw_id) for raw_id in raw_ids])
    )
    assert collect_rows(
        variants_df, "raw_value", "canonical_value", "canonical_rows"
    ) == [
        ("0000-0000-0042", "000000000042", 1),
        ("42", "000000000042", 1),
    ]


def test_completion_curve_right_censors_open_jobs(spark):
    events_df = create_clean_events_df(
        spark,
        *[
            event("2024-01-01", "started", job=job)
            for job in ("quick", "slow", "never")
        ],
        event("2024-01-01 00:30", "completed", job="quick"),
        event("2024-01-01 05:00", "completed", job="slow"),
        event("2024-01-01 23:00", "started", job="young"),
    )
    curve_df = stages.estimate_completion_curve(events_df, date(2024, 1, 2))
    assert collect_rows(curve_df, "hour", "running", "share") == [
        (0, 4, pytest.approx(1 / 4)),
        (5, 2, pytest.approx(1 - 3 / 4 * 1 / 2)),
    ]
