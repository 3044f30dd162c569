"""Test winnowing against a reference implementation and verify its match guarantee."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text, table
from weekledger.llm.hashing import rolling_hashes, window_minima
from weekledger.llm.winnowing import (
    GRAM_SIZE,
    WINDOW_SIZE,
    fingerprint,
    build_fingerprint_index,
    jaccard_similarity,
)


def reference_fingerprints(
    symbols: np.ndarray, gram_size: int, window_size: int
) -> list[tuple]:
    hashes = rolling_hashes(symbols, gram_size).tolist()
    selected = {}
    for start in range(len(symbols) - gram_size - window_size + 2):
        position = min(range(start, start + window_size), key=lambda i: (hashes[i], -i))
        selected.setdefault(position, (start, position, hashes[position]))
    return list(selected.values())


def compute_fingerprints(
    symbols: np.ndarray, gram_size: int, window_size: int
) -> list[tuple]:
    starts, positions, hashes = window_minima(symbols, gram_size, window_size)
    return list(
        zip(starts.tolist(), positions.tolist(), hashes.astype(np.uint64).tolist())
    )


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 5), st.integers(1, 12))
def test_selects_rightmost_minimum_per_window(symbols, gram_size, window_size):
    symbols = np.array(symbols, np.uint32)
    assert compute_fingerprints(
        symbols, gram_size, window_size
    ) == reference_fingerprints(symbols, gram_size, window_size)


def test_fingerprints_match_reference_across_block_boundaries():
    symbols = np.random.default_rng(0).integers(0, 3, 140_000, np.uint8)
    assert compute_fingerprints(symbols, 4, 9) == reference_fingerprints(symbols, 4, 9)


@given(st.lists(st.integers(0, 0x10FFFF), min_size=6, max_size=40), st.integers(1, 6))
def test_rolling_hash_matches_standalone_ngram_hash(symbols, gram_size):
    symbols = np.array(symbols, np.uint32)
    for position, hash_value in enumerate(rolling_hashes(symbols, gram_size)):
        assert [hash_value] == list(
            rolling_hashes(symbols[position : position + gram_size], gram_size)
        )


def test_index_locates_all_shared_passages_of_guaranteed_length(spark):
    rng, texts = Random(1), []
    for _ in range(100):
        passage = generate_text(rng, 30)[: GRAM_SIZE + WINDOW_SIZE - 1]
        texts += [
            f"😀{generate_text(rng, 20)}<{passage}>{generate_text(rng, 9)}",
            f"({passage}){generate_text(rng, 9)}",
        ]
    grams_by_doc = {}
    for doc_id, hash_value, position in build_fingerprint_index(
        create_docs_df(spark, texts)
    ).collect():
        grams_by_doc.setdefault(doc_id, {})[hash_value] = texts[doc_id][
            position : position + GRAM_SIZE
        ]
    for i in range(0, len(texts), 2):
        shared = grams_by_doc[i].keys() & grams_by_doc[i + 1].keys()
        assert shared and all(
            grams_by_doc[i][hash_value] == grams_by_doc[i + 1][hash_value]
            for hash_value in shared
        )


def test_fingerprint_counts_for_edge_case_and_long_texts(spark):
    long_text = generate_text(Random(2), 200_000)
    docs_df = create_docs_df(spark, [*EDGE_CASE_TEXTS[:5], "a" * 60, long_text])
    sizes = collect_values(
        docs_df.withColumn("n", F.size(fingerprint("text")["hashes"])), "n", "doc_id"
    )
    assert sizes[:-1] == [0, 0, 1, 1, 1, 11]
    assert sizes[-1] == pytest.approx(2 * len(long_text) / (WINDOW_SIZE + 1), rel=0.02)


def test_jaccard_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    left = generate_text(Random(3), 600)
    right = generate_text(Random(4), 600)
    pairs = [
        (0, left, left),
        (1, None, ""),
        (2, left, right),
        (3, left, None),
        (4, left, left + right),
    ]
    similarity_df = table(
        spark, "pair int, one string, other string", pairs
    ).withColumn("near", jaccard_similarity(fingerprint("one"), fingerprint("other")))
    assert collect_values(similarity_df, "near", "pair") == [
        1,
        1,
        0,
        0,
        pytest.approx(0.5, abs=0.05),
    ]


def test_index_handles_edge_case_rows_and_empty_input(spark):
    docs_df = table(
        spark,
        "doc_id long, text string, hash int",
        [(None, "x", 1)] * 2 + [(1, None, 2)],
    )
    assert collect_rows(build_fingerprint_index(docs_df), "doc_id", "position") == [
        (None, 0),
        (None, 0),
    ]
    assert build_fingerprint_index(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fingerprint("text", gram=0)
