"""Ready-to-run corpus jobs. Each takes a SparkSession and a folder of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic) and `embeddings`
(vec_id, embedding, label). Plans return metrics for every row; use the underlying operators to
get the actual texts and spans.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.credentials import scan_secrets
from weekledger.llm.embeddings import find_near_duplicate_vectors
from weekledger.llm.jaccard import find_near_duplicate_groups
from weekledger.llm.mixing import assign_cyclic_weights, plan_mix
from weekledger.llm.packing import pack_documents
from weekledger.llm.passages import remove_repeated_passages
from weekledger.llm.staging import stage
from weekledger.llm.texts import (
    WORD_PATTERN,
    null_to_empty,
    vectorized_word_count,
    to_utf8_bytes,
    word_count,
)
from weekledger.llm.tokens import count_tokens, prove_vocabulary
from weekledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from weekledger.operators.salting import lookup_join
from weekledger.sources.folders import escape_glob

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the named Parquet file or dataset from `folder`."""
    return spark.read.parquet(f"{escape_glob(folder)}/{table}.parquet")


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than `limit` tokens.

    `tokenizer_path` defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(
        read_table(spark, folder, "documents"), prove_vocabulary(path)
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts by kind and a digest of strong secrets, plus all secret spans."""
    scanned = scan_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    strong_spans = F.filter("secrets", lambda span: span["is_strong"])

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        items = F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        )
        return F.array_join(items, ",")

    def count_by_kind(kind: str) -> Column:
        count = F.size(F.filter(strong_spans, lambda span: span["kind"] == kind))
        return count.cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_by_kind, ("assign", "access", "hex")),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label neighbors (cosine >= 0.93) and its component."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `folder`, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return train_toxicity(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction at a 0.5 threshold, and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, toxicity_model(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mix_plan = plan_mix(
        doc_sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS), F.col("size")
    )
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies", "source"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages; report the amount removed per document and a digest of the rest."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-word sequences, keeping exact and near duplicates apart."""
    docs = read_table(spark, folder, "documents")
    # Rows with no id or no words would not be grouped, so key them by a hash of their text.
    usable_id = F.when(F.col("text").rlike(WORD_PATTERN), F.col("doc_id").cast("long"))
    key = F.coalesce(usable_id, F.xxhash64(null_to_empty("text")))
    groups = find_near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    duplicates = groups.select(F.col("doc_id").alias("key"), "component_id")
    duplicates = stage(duplicates.where("key != component_id").distinct())
    size = vectorized_word_count("text").alias("size")
    doc_sizes = docs.select("doc_id", "source", key.alias("key"), size)
    grouped = lookup_join(
        doc_sizes, duplicates, ["key"], ["doc_id", "source", "size"], "left"
    )
    return pack_documents(
        grouped, size=F.col("size"), cluster=F.coalesce("component_id", "key")
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def _n_bytes() -> Column:
    return F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes")
