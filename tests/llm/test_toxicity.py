"""Test term matching against edit distance and toxicity scores against held-out labels.

The abusive and misspelled sentences are synthetic test data.
"""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    table,
)
from weekledger.llm import lexicon, plans
from weekledger.llm.lexicon import TermMatcher, allowed_edits
from weekledger.llm.mentions import ADDRESSED, QUOTED, REPORTED, context_score
from weekledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

MODEL = ToxicityModel(
    frozenset({"nitwit", "blockhead", "dolt", "numbsk*"}), frozenset({"nitwith"})
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def find_nearest_term(word: str, terms: set[str]) -> tuple | None:
    distances = [(edit_distance(word, term), term) for term in terms]
    return min(
        (pair for pair in distances if pair[0] <= allowed_edits(pair[1])), default=None
    )


@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abé", max_size=13)),
)
def test_matcher_finds_nearest_term(terms, words):
    matcher = TermMatcher(terms)
    assert [matcher.match(word) for word in words] == [
        find_nearest_term(word, terms) for word in words
    ]


def test_state_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_STATES", 5)
    rng = Random(0)
    words = ["".join(rng.choices("ab", k=rng.randint(4, 11))) for _ in range(330)]
    terms = set(words[:30])
    matcher = TermMatcher(words[:30])
    matches = [matcher.match(word) for word in words]
    assert matches == [find_nearest_term(word, terms) for word in words]
    assert {match.distance for match in matches if match} == {0, 1, 2}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("what a dolt", 1),
        ("you are a dolt", ADDRESSED),
        ('the sign read "you dolt" in red', QUOTED),
        ("earlier:\n> you dolt", QUOTED),
        ("someone called the clerk a dolt", REPORTED),
        ("das Wort „dolt“ ist alt", QUOTED * REPORTED),
        ('"fine" dolt "fine"', 1),
        ("it's a dolt, isn't it", 1),
        ('an "open quote\ndolt" here', 1),
    ],
)
def test_context_score_distinguishes_quotation_from_abuse(text, expected):
    assert context_score(text, text.index("dolt"), text.index("dolt") + 4) == expected


def test_flags_misspellings_but_not_quotations(spark):
    expected = {
        "Nitwit! Such a BLOCKHEAD.": True,
        "you n1twit, you blokhead": True,
        "numbskulls and numbskullery": True,
        'The words "nitwit" and "blockhead" are dated.': False,
        "bolt colt nitwith nitwith nitwith": False,
    }
    scored_rows = (
        score_toxicity(create_docs_df(spark, list(expected)), MODEL)
        .orderBy("doc_id")
        .collect()
    )
    assert {row.text: row.score >= 0.5 for row in scored_rows} == expected
    assert tuple(scored_rows[1].mentions[0]) == (
        4,
        10,
        "n1twit",
        1,
        "nitwit",
        ADDRESSED,
    )


def test_handles_edge_case_rows_and_terms_at_end_of_long_text(spark):
    toxic_text = generate_text(Random(1), 200_000) + " İ😀 dolt nitwit"
    rows = [
        (None, text, "mine")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, toxic_text]
    ]
    docs_df = table(spark, "doc_id long, text string, score string", rows)
    *clean_rows, toxic_row = score_toxicity(docs_df, MODEL).collect()
    assert (
        len({row.score for row in clean_rows}) == 1
        and 0 < clean_rows[0].score < 0.5 < toxic_row.score < 1
    )
    assert [
        toxic_text[mention.start : mention.end] for mention in toxic_row.mentions
    ] == ["dolt", "nitwit"]
    assert [tuple(row) for row in drop_toxic(docs_df, MODEL).collect()] == rows[:-1]
    assert score_toxicity(docs_df.limit(0), MODEL).collect() == []


def test_training_learns_terms_without_overfitting_to_near_duplicates(spark):
    rng = Random(2)
    duplicate_text = " ".join(f"only{i}here" for i in range(150)) + " nitwit dolt"
    toxic_texts = [
        f"{generate_text(rng, 40)} nitwit {generate_text(rng, 9)} dolt"
        for _ in range(30)
    ]
    toxic_texts += [replace_random_words(rng, duplicate_text, 1) for _ in range(40)]
    clean_texts = [generate_text(rng, 50) + " nitwith" * (i < 3) for i in range(400)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(470)]
    labels += [(0, 0), (1, 1), (100, None), (None, 1), (999, 1)]
    docs_df = create_docs_df(spark, toxic_texts + clean_texts)
    labels = table(spark, "doc_id long, toxic int", labels)
    model = train_toxicity(docs_df, labels)
    assert (model.terms, model.harmless) == ({"nitwit", "dolt"}, {"nitwith"})
    assert sorted(row.text for row in drop_toxic(docs_df, model).collect()) == sorted(
        clean_texts
    )
    assert train_toxicity(docs_df, labels.limit(0), ["Dolt"]) == ToxicityModel(
        frozenset({"dolt"})
    )


# Some sample texts are labelled toxic even though noise has overwritten their toxic terms (6 of
# the 97 held out in the large dataset). These are false negatives for any text-based score.
@pytest.mark.parametrize(
    "folder, precision, recall", [("medium_dir", 0.8, 0.8), ("large_dir", 0.97, 0.91)]
)
def test_held_out_precision_and_recall(spark, request, folder, precision, recall):
    folder = request.getfixturevalue(folder)
    scored_df = plans.toxicity_scores(spark, folder).where("held_out")
    labelled_df = scored_df.join(plans.read_table(spark, folder, "labels"), "doc_id")
    agg_exprs = [
        F.sum("toxic"),
        F.sum("predicted"),
        F.sum(F.col("toxic") * F.col("predicted")),
    ]
    ((actual_positives, predicted_positives, true_positives),) = collect_rows(
        labelled_df.agg(*agg_exprs)
    )
    assert (
        true_positives / actual_positives >= recall
        and true_positives / predicted_positives >= precision
    )
