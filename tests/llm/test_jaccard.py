"""Tests for signature trees and the Jaccard similarity join against a brute-force reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    reference_connected_components,
    generate_text,
    table,
)
from weekledger.llm import shingles
from weekledger.llm.batches import map_groups
from weekledger.llm.jaccard import (
    drop_near_duplicates,
    count_similarity_links,
    find_near_duplicate_groups,
)
from weekledger.llm.signatures import (
    SimilarityJoin,
    SpanningJoin,
    build_tree,
    build_leaves,
)
from weekledger.llm.staging import stage


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(sets), 2
        )
        if left_set
        and len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]


def build_tree_from_sets(sets: list[set]):
    return build_tree(
        build_leaves(
            [np.array(sorted(tokens)) for tokens in sets], list(map(len, sets))
        )
    )


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_tree_traversal_matches_brute_force(sets, threshold):
    expected = brute_force_similar_pairs(sets, threshold)
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in SimilarityJoin(threshold).within(build_tree_from_sets(sets))
        )
        == expected
    )
    spanning_join = SpanningJoin(threshold, range(len(sets)))
    for pair in spanning_join.within(build_tree_from_sets(sets)):
        spanning_join.connect(*pair)
    roots = reference_connected_components(range(len(sets)), expected)
    assert {member: spanning_join.root(member) for member in roots} == roots


def test_prunes_dissimilar_clusters_and_already_connected_duplicates():
    class VisitCountingJoin(SpanningJoin):
        visits = 0

        def _is_worth_visiting(self, left, right):
            self.visits += 1
            return super()._is_worth_visiting(left, right)

    sets = [{*range(i % 8 * 50, i % 8 * 50 + 50), -i - 1} for i in range(512)]
    join = VisitCountingJoin(Fraction(3, 4), range(512))
    for pair in join.within(build_tree_from_sets(sets)):
        join.connect(*pair)
    assert [join.root(member) for member in range(512)] == list(range(8)) * 64
    assert join.visits < 10 * 512


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Generate duplicates, variants above and below the threshold, a chain and a shared passage."""
    rng = Random(0)
    base, duplicate, passage, chain_text = (
        generate_text(rng, num_words) for num_words in (120, 50, 70, 400)
    )
    texts = [duplicate] * 120 + [
        replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 60))}" for _ in range(80)]
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 300, 12)
    ]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, chunk_shingles",
    [(5, 0.75, 2**16), (5, 0.75, 1500), (2, 0.9, 3000)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, corpus, as_if_large, width, threshold, chunk_shingles
):
    sets = [reference_shingles(text, width) for text in corpus]
    roots = reference_connected_components(
        range(len(sets)), brute_force_similar_pairs(sets, Fraction(str(threshold)))
    )
    groups_df = find_near_duplicate_groups(
        create_docs_df(spark, corpus), width, threshold, chunk_shingles
    )
    assert collect_rows(groups_df) == [
        (doc_id, len(sets[doc_id]), root) for doc_id, root in roots.items()
    ]


def test_prefilters_unrelated_texts_without_exploding_shingles(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(shingles, "stage", explain_and_stage)
    rng = Random(2)
    duplicate, original, *unrelated = (generate_text(rng, 600) for _ in range(22))
    related = [*[duplicate] * 50, original, replace_random_words(rng, original, 3)]
    shingles_df = shingles.shingle_documents(
        create_docs_df(spark, related + unrelated), 5, Fraction(3, 4)
    )
    assert collect_rows(
        shingles_df.selectExpr("doc_id", "size", "size(shingles) = size")
    ) == [
        (doc_id, len(reference_shingles(text)), text in related)
        for doc_id, text in enumerate(related + unrelated)
    ]
    query_plans = capsys.readouterr().out
    assert "Exchange" in query_plans and "explode" not in query_plans


def measure_prefilter_shuffle_rows(spark, monkeypatch, num_unrelated: int) -> int:
    """Prefilter unrelated texts plus a few duplicates; return the largest shuffle's row count."""
    row_counts = []

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(shingles, "map_groups", map_groups_spy)
    rng = Random(3)
    original = generate_text(rng, 200)
    related = [original] * 5 + [
        replace_random_words(rng, original, 1) for _ in range(5)
    ]
    texts = related + [generate_text(rng, 200) for _ in range(num_unrelated)]
    shingles_df = shingles.shingle_documents(
        create_docs_df(spark, texts), 5, Fraction(1, 2)
    )
    assert collect_rows(
        shingles_df.selectExpr("doc_id", "size", "size(shingles) = size")
    ) == [
        (doc_id, len(reference_shingles(text)), text in related)
        for doc_id, text in enumerate(texts)
    ]
    return max(row_counts)


def test_shuffle_rows_are_not_quadratic_in_partition_count(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 64, "spark.sql.adaptive.enabled": False})
    assert measure_prefilter_shuffle_rows(spark, monkeypatch, 500) < 2 * 500


def test_shuffle_rows_are_not_quadratic_in_bucket_count(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 32})
    monkeypatch.setattr(shingles, "_BUCKET_BYTES", 2**14)
    monkeypatch.setattr(shingles, "_FAN_OUT", 16, raising=False)
    assert measure_prefilter_shuffle_rows(spark, monkeypatch, 2000) < 3 * 2000


def test_counts_each_similarity_link_once(spark, corpus):
    pairs = brute_force_similar_pairs(
        [reference_shingles(text) for text in corpus], Fraction(3, 4)
    )
    link_counts_df = count_similarity_links(
        create_docs_df(spark, corpus), chunk_shingles=4000
    )
    assert collect_rows(link_counts_df) == sorted(
        Counter(doc_id for pair in pairs for doc_id in pair).items()
    )


def test_handles_threshold_boundary_tokenization_and_edge_case_rows(spark):
    long_text = generate_text(Random(1), 100_000)
    expected = [
        (None, "a b", 1, None),
        (1, "1 2 3 4 5 6 7 8", 4, 1),
        (2, "1 2 3 4 5 6 7", 3, 1),
        (3, "1 2 3 4 5 6", 2, 3),
        (4, "A\x0b B\r\n", 1, 4),
        (5, "a b", 1, 4),
        (5, "a b", 1, 4),
        (5, "ä b", 1, 4),
        (6, "ä B", 1, 4),
        (7, "Ä b", 1, 7),
        (8, "a\xa0b", 1, 8),
        (9, None, 0, 9),
        (10, "", 0, 10),
        (11, " ", 0, 11),
        (12, long_text, len(reference_shingles(long_text)), 12),
        (13, f"{long_text} more", len(reference_shingles(long_text)) + 1, 12),
    ]
    docs = table(spark, "doc_id long, text string, size int, root int", expected)
    assert collect_rows(find_near_duplicate_groups(docs)) == [
        (row[0], *row[2:]) for row in expected
    ]
    assert find_near_duplicate_groups(docs.limit(0)).collect() == []


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [(None, "a", 0), (None, "a", 0), (1, "a", 1), (3, None, 4), (4, None, 5)]
    rows = [*expected, (1, "a", 1), (1, "b", 2), (2, "A", 3), (5, "b", 6)]
    docs = table(spark, "doc_id long, text string, count int", rows)
    assert collect_rows(drop_near_duplicates(docs)) == expected
