"""Test batched word splitting and shingling against splitting each text individually."""

import tracemalloc
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text
from weekledger.llm import shingles
from weekledger.llm.words import iter_word_batches, hash_words

# The invalid and control bytes are synthetic test data.
PIECES = [bytes([code]) for code in b"aAzZ@[\0\x08\t\n\x0b\x0c\r\x0e\x1c \x85\xa0\xff"]
TEXTS = st.lists(
    st.lists(st.sampled_from([*PIECES, b"seventh", b" a b "])).map(b"".join)
)


def assert_words_match_split(texts: list[bytes]) -> None:
    actual, hashes = [], []
    for batch in iter_word_batches(pa.array(texts, pa.binary())):
        words = [
            batch.content[start:end] for start, end in zip(batch.starts, batch.ends)
        ]
        actual += [words[start:end] for start, end in pairwise(batch.bounds)]
        hashes += hash_words(batch).tolist()
    assert actual == [text.split() for text in texts]
    lowercased = b" ".join(texts).lower().split()
    assert (
        len(set(zip(lowercased, hashes, strict=True)))
        == len(set(lowercased))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_splits_and_hashes_invalid_and_control_bytes(texts):
    assert_words_match_split(texts)


def test_texts_are_not_split_across_batches():
    rng = Random(0)
    lengths = [*rng.choices(range(400), k=300), 50_000, 0, 1, 50_000]
    assert_words_match_split(
        [generate_text(rng, length).encode() for length in lengths]
    )


def test_word_hash_depends_on_every_byte():
    assert_words_match_split(
        [
            b"a" * position + replacement + b"a" * (length - position - 1)
            for length in (*range(40), 255, 256, 257)
            for position in range(length)
            for replacement in (b"a", b"A", b"b", b"\0")
        ]
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_hashing_preserves_shingle_overlap(texts, width):
    unhashed = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (text.lower().split() for text in texts)
    ]
    hashed = list(
        map(set, shingles.iter_shingle_sets(pa.array(texts, pa.binary()), width))
    )
    assert list(map(len, hashed)) == list(map(len, unhashed))
    for i, j in combinations(range(len(texts)), 2):
        assert len(hashed[i] & hashed[j]) == len(unhashed[i] & unhashed[j])


def test_shingling_avoids_per_word_python_allocations():
    num_words = 200_000
    batch = pa.record_batch(
        {"doc_id": [0], "text": [generate_text(Random(1), num_words).encode()]}
    )
    tracemalloc.start()
    try:
        list(shingles._partition_shingles(iter([batch]), 5, Fraction(3, 4), 1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 130 * num_words
