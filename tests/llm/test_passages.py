"""Test suffix sorting against `sorted` and passage removal against a brute-force reference."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    table,
)
from weekledger.llm import plans
from weekledger.llm.passages import remove_repeated_passages
from weekledger.llm.suffixes import DIFFERENCE_COVER, PERIOD, SuffixSorter


def brute_force_remove_passages(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        remaining = bytes(byte for byte, is_masked in zip(data, mask) if not is_masked)
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def assert_matches_brute_force(result_df, length: int) -> None:
    rows = result_df.collect()
    actual = [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]
    assert actual == brute_force_remove_passages([row.text for row in rows], length)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=3), st.integers(1, 150)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 3),
    st.sampled_from([16, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(runs, copies, bucket_size):
    data = b"".join(pattern * repeats for pattern, repeats in runs) * copies
    buckets = SuffixSorter(data).buckets(np.arange(len(data)), bucket_size)
    expected = sorted(range(len(data)), key=lambda start: data[start:] + b"\x01")
    assert np.concatenate(list(buckets)).tolist() == expected


def test_removal_respects_min_length_and_document_boundaries(spark):
    rng = Random(0)
    exact, short, split, repeated = (rng.randbytes(120).hex() for _ in range(4))
    texts = [
        f"<{exact[:200]}>",
        f"({exact[:200]})",
        f"<{short[:199]}>",
        f"({short[:199]})",
    ]
    texts += [
        split,
        split[:120],
        split[120:],
        f"{repeated}, {repeated}.",
        "a" * 200,
        "b" * 201,
    ]
    rows = collect_rows(
        remove_repeated_passages(create_docs_df(spark, texts)), "doc_id", "kept"
    )
    assert [data.decode() for _, data in rows] == [
        "<>",
        "()",
        *texts[2:7],
        ", .",
        "a" * 200,
        "",
    ]


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(200, 2**18), (200, 1500), (12, 40)]
)
def test_removal_matches_brute_force_with_skewed_anchors(
    spark, as_if_large, length, max_anchor_bytes
):
    rng = Random(1)
    passage = generate_text(rng, 50)
    duplicate_text = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 40)} {passage[:110]} {generate_text(rng, 40)}"
        for _ in range(30)
    ]
    texts += [duplicate_text] * 40 + [
        replace_random_words(rng, duplicate_text, 4) for _ in range(20)
    ]
    texts += [generate_text(rng, 100) for _ in range(20)] + [
        "-" * 3000,
        "-" * 199,
        "xyz" * 67,
        "uv" * 101,
    ]
    result_df = remove_repeated_passages(
        create_docs_df(spark, texts), length, max_anchor_bytes
    )
    assert result_df.count() == len(texts)
    assert_matches_brute_force(result_df, length)


def test_handles_edge_case_rows_long_texts_and_empty_input(spark):
    rng = Random(2)
    long_text = generate_text(rng, 30_000)
    duplicate_text = generate_text(rng, 60)
    rows = [
        (None, text, "mine")
        for text in [
            *EDGE_CASE_TEXTS,
            long_text,
            long_text[56_000:60_000],
            "z" * 150_000,
        ]
    ]
    rows += [(1, duplicate_text, "mine")] * 2 + [(1, generate_text(rng, 60), "mine")]
    docs_df = table(
        spark, "doc_id long, text string, key string, kept int, row int", rows
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == ["doc_id", "text", "key", "row", "removed", "kept"]
    assert collect_rows(result_df, *docs_df.columns[:3]) == collect_rows(
        docs_df, *docs_df.columns[:3]
    )
    assert_matches_brute_force(result_df, 200)
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


def test_suffix_array_dedup_hashes_remaining_text(spark, small_dir):
    docs = collect_rows(
        plans.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            docs, brute_force_remove_passages([row[1] for row in docs], 200)
        )
        for size in [len(text.encode())]
    ]
    assert collect_rows(plans.suffix_array_dedup(spark, small_dir)) == expected
