"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the input directory. Its
result is written as Parquet to the cluster's shared directory and read back, so a failure never
recomputes an earlier stage. Every stage except the last preserves the document schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.credentials import redact_secrets
from weekledger.llm.jaccard import drop_near_duplicates
from weekledger.llm.mixing import assign_cyclic_weights, mix_sources
from weekledger.llm.packing import pack_documents
from weekledger.llm.plans import SOURCE_WEIGHTS, read_table, toxicity_model
from weekledger.llm.staging import stage_only_result
from weekledger.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model built from the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 5, 2 and 1."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, placing copies of a document in separate sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("source_mix", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequence placements."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage_only_result(spark, partial(transform, spark, docs, sf_dir))
    return docs
