"""Tests that operators tolerate invalid UTF-8. The input text is deliberately corrupted."""

import os

import pytest
from pyspark.sql import functions as F

from weekledger.llm.chat import format_conversations
from weekledger.llm.credentials import redact_secrets
from weekledger.llm.passages import remove_repeated_passages
from weekledger.llm.plans import TOKENIZER_FILE
from weekledger.llm.tokens import count_tokens, prove_vocabulary
from weekledger.llm.toxicity import ToxicityModel, drop_toxic
from weekledger.llm.winnowing import build_fingerprint_index

INVALID_UTF8 = b"a\xffb"


@pytest.fixture
def docs(spark):
    return (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", F.lit(INVALID_UTF8).cast("string"))
    )


def test_text_operators_decode_invalid_bytes_as_replacement_character(docs):
    vocabulary = prove_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert count_tokens(docs, vocabulary).select("n_tokens").collect() == [(3,)]
    assert build_fingerprint_index(docs).count() == redact_secrets(docs).count() == 1
    assert drop_toxic(docs, ToxicityModel(frozenset("ab"))).count() == 0
    turns_df = docs.selectExpr("1 AS conv_id", "0 AS turn", "'user' AS role", "text")
    assert "a\N{REPLACEMENT CHARACTER}b" in format_conversations(turns_df).first().text


def test_passage_removal_preserves_invalid_bytes(docs):
    assert remove_repeated_passages(docs).select("kept").collect() == [(INVALID_UTF8,)]
