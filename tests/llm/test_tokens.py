"""Test token counts against the reference tokenizer's encodings."""

import json
import os
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from weekledger.llm import plans
from weekledger.llm.tokens import TokenCounter, count_tokens, prove_vocabulary

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0\0'!1٣aSé日😀",
    "  ",
    "'s",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(path) -> TokenCounter:
    return TokenCounter(prove_vocabulary(path))


@pytest.fixture(scope="module")
def encoded_length(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=8)
)
def test_counts_match_tokenizer(counter, encoded_length, texts):
    assert counter.count(texts) == [encoded_length(text) for text in texts]


def test_counts_match_tokenizer_across_unicode_planes(counter, encoded_length):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 7)]
    texts = [
        "".join(f" a{chr(code_point)}'s" for code_point in code_points[start::50])
        for start in range(50)
    ]
    assert counter.count(texts) == [encoded_length(text) for text in texts]


def test_whole_tokens_exclude_entries_unreachable_by_merges(path, tmp_path):
    config = json.loads(Tokenizer.from_file(path).to_str())
    byte_tokens = {
        token: rank for token, rank in config["model"]["vocab"].items() if rank < 256
    }
    config["added_tokens"] = []
    config["model"]["vocab"] = byte_tokens | {"ab": 256, "bc": 257, "abc": 258}
    config["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    vocabulary = prove_vocabulary(str(tmp_path / "tiny.json"))
    assert [token for token in vocabulary.whole_tokens if len(token) > 1] == [
        b"ab",
        b"bc",
    ]
    assert TokenCounter(vocabulary).count(["abc", "bc", ""]) == [2, 1, 0]


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        prove_vocabulary(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))


def test_handles_edge_case_rows_long_texts_and_empty_input(spark, path, encoded_length):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        generate_text(Random(0), 250_000),
        "!" * 100_000,
        " " * 10_000,
    ]
    rows = [(None, text, "replaced") for text in texts]
    docs_df = table(spark, "doc_id long, text string, n_tokens string", rows)
    result_df = count_tokens(docs_df, prove_vocabulary(path))
    assert result_df.columns == docs_df.columns
    assert [row.n_tokens for row in result_df.collect()] == [
        encoded_length(text) for text in texts
    ]
    assert count_tokens(docs_df.limit(0), prove_vocabulary(path)).collect() == []


def test_token_counts_plan_covers_every_document(spark, small_dir, encoded_length):
    docs = collect_rows(
        plans.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), encoded_length(text)) for doc_id, text in docs
    ]
    assert collect_rows(plans.token_counts(spark, small_dir)) == [
        (*row, row[2] > 512) for row in counts
    ]
