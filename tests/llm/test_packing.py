"""Tests for best-fit packing against an exhaustive bin search and the per-bin constraints."""

from collections import Counter, defaultdict
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    table,
)
from weekledger.llm import plans
from weekledger.llm.packing import BinConstraints, pack_best_fit, pack_documents
from weekledger.llm.texts import vectorized_word_count, word_count

RULES = BinConstraints(capacity=20, max_sources=2, apart=[("a", None)])
SOURCES = st.sampled_from([*"abc", None])


def is_valid_bin(chunks: list[tuple], rules: BinConstraints) -> bool:
    sizes, sources, clusters = zip(*chunks)
    non_null_clusters = [cluster for cluster in clusters if cluster is not None]
    return (
        sum(sizes) <= rules.capacity
        and len(set(sources)) <= rules.max_sources
        and not any(set(pair) <= set(sources) for pair in rules.apart)
        and len(set(non_null_clusters)) == len(non_null_clusters)
    )


def validate_bins(placements: list, rules: BinConstraints) -> dict[int, list]:
    bins = defaultdict(list)
    for row in sorted(placements, key=lambda row: (row.offset, row.size)):
        assert row.offset == sum(size for size, _, _ in bins[row.bin_id])
        bins[row.bin_id].append((row.size, row.source, row.cluster))
    assert all(is_valid_bin(chunks, rules) for chunks in bins.values())
    return bins


@given(st.lists(st.tuples(st.integers(0, 20), SOURCES, st.none() | st.integers(0, 3))))
def test_assigns_each_chunk_to_fullest_compatible_bin(chunks):
    bins = []
    for chunk, placement in zip(chunks, pack_best_fit(chunks, RULES), strict=True):
        bin_loads = [sum(size for size, _, _ in contents) for contents in bins]
        candidates = [
            bin_id
            for bin_id, contents in enumerate(bins)
            if is_valid_bin([*contents, chunk], RULES)
        ]
        best_bin = max(candidates, key=bin_loads.__getitem__, default=len(bins))
        assert placement == (best_bin, [*bin_loads, 0][best_bin])
        bins += [] if candidates else [[]]
        bins[best_bin].append(chunk)


def test_skewed_source_and_cluster_are_fully_packed_across_balanced_shards(spark):
    rng = Random(0)
    rules = BinConstraints(capacity=100, max_sources=2, apart=[("a", "b")])
    rows = [
        (n, rng.choice("hhhabc"), rng.randint(0, 260), n % 500) for n in range(3000)
    ]
    rows += [(None, "h", 30, -1)] * 1500
    docs = table(spark, "doc_id long, source string, n long, family long", rows)
    packed_df = pack_documents(
        docs, rules, F.col("n"), F.col("family"), shard_pieces=500
    )
    placements = packed_df.collect()
    validate_bins(placements, rules)
    assert Counter((row.doc_id, row.start, row.size) for row in placements) == Counter(
        (doc_id, start, min(size - start, 100))
        for doc_id, _, size, _ in rows
        for start in range(0, max(size, 1), 100)
    )
    assert sorted(row.copy for row in placements if row.doc_id is None) == list(
        range(1500)
    )
    assert max(Counter(row.bin_id >> 24 for row in placements).values()) < 600
    repacked_df = pack_documents(
        docs.repartition(7), rules, F.col("n"), F.col("family"), 500
    )
    assert collect_rows(repacked_df) == collect_rows(packed_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "s", ""),
        (3, "s", "a b"),
        (3, "s", "a b"),
        (4, None, "w " * 4100),
    ]
    docs = table(
        spark, "doc_id long, source string, text string, size int, bin_id int", rows
    )
    packed_df = pack_documents(docs)
    validate_bins(packed_df.collect(), BinConstraints())
    assert collect_rows(packed_df, "doc_id", "copy", "start", "size") == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 2),
        (3, 1, 0, 2),
        (4, 0, 0, 2048),
        (4, 0, 2048, 2048),
        (4, 0, 4096, 4),
    ]
    assert pack_documents(docs.limit(0)).collect() == []


def test_vectorized_word_count_matches_regex_word_count(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    texts = [text if text is None else text.encode() for text in EDGE_CASE_TEXTS]
    texts += [b"\xe2 \xff\tx\xf0\x9f\n", "a\x1cb\x85c\x0bd".encode()]
    docs = table(spark, "text binary", [(text,) for text in texts])
    text_col = F.col("text").cast("string")
    counts = docs.select(
        vectorized_word_count(text_col), word_count(text_col)
    ).collect()
    assert [row[0] for row in counts] == [row[1] for row in counts]


def test_packing_plan_separates_near_duplicates_regardless_of_doc_id(spark, tmp_path):
    rng = Random(0)
    # All texts are synthetic test data.
    original = generate_text(rng, 120)
    rows = [
        (doc_id, "near", replace_random_words(rng, original, 1))
        for doc_id in [*range(6), 5, None, None]
    ]
    rows += [rows[1], (None, "near", rows[0][2]), (6, "blank", ""), (7, "blank", None)]
    rows += [(doc_id, "other", generate_text(rng, 50)) for doc_id in (8, 9, None, None)]
    docs = table(spark, "doc_id long, source string, text string", rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placements = plans.best_fit_packing(spark, str(tmp_path)).collect()
    validate_bins(placements, BinConstraints())
    assert Counter((row.doc_id, row.source, row.size) for row in placements) == Counter(
        (doc_id, source, len((text or "").split())) for doc_id, source, text in rows
    )
    bins_per_source = Counter(
        source for source, _ in {(row.source, row.bin_id) for row in placements}
    )
    assert bins_per_source == {"near": 11, "blank": 2, "other": 1}


def test_packing_plan_achieves_high_bin_utilization(spark, medium_dir):
    doc_rows = plans.read_table(spark, medium_dir, "documents").collect()
    placements = plans.best_fit_packing(spark, medium_dir).collect()
    total_words = sum(len(row.text.encode().split()) for row in doc_rows)
    assert sum(row.size for row in placements) == total_words
    assert (
        total_words / (2048 * len(validate_bins(placements, BinConstraints()))) > 0.95
    )
