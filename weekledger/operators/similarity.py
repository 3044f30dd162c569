"""Exact clustering of short texts by Jaccard similarity, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize

CHUNK_TEXTS = 200


def similarity_links(texts: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return edges with the same connected components as the full text similarity graph.

    `texts` has a single column of distinct, space-separated texts. Two texts are similar if the
    Jaccard similarity of their words is at least `min_similarity`, which implies that they share
    one of their rarest words (prefix filtering). Texts are blocked on those words and first
    compared with the block's leader, its lexicographically smallest text, so near-duplicates cost
    one comparison each. Only texts that don't match the leader are compared with the rest of the
    block, in chunks.
    """
    prefix_index = materialize(_build_prefix_index(texts.toDF("text"), min_similarity))
    by_word = prefix_index.groupBy("word")
    leaders = by_word.agg(F.min("text").alias("leader"), F.count("*").alias("texts"))
    with_leader = materialize(
        salted_join(prefix_index, leaders.where(F.col("texts") > 1), ["word"], ["text"])
    )

    def is_similar_to(other: Column) -> Column:
        left = _distinct_words("text")
        right = _distinct_words(other)
        overlap = F.size(F.array_intersect(left, right))
        union_size = F.size(F.array_union(left, right))
        return overlap >= min_similarity * union_size

    matches_leader = is_similar_to(F.col("leader"))
    chunk_id = F.pmod(F.xxhash64("text"), F.ceil(F.col("texts") / CHUNK_TEXTS))
    chunks = with_leader.groupBy("word", chunk_id).agg(
        F.collect_list("text").alias("others")
    )
    candidates = salted_join(
        with_leader.where(~matches_leader), chunks, ["word"], ["text"]
    )
    remaining_edges = candidates.select(
        "text", F.explode(F.filter("others", is_similar_to))
    )
    return (
        with_leader.where(matches_leader)
        .select("text", "leader")
        .union(remaining_edges)
    )


def _build_prefix_index(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Index each `text` by enough of its rarest words that any similar text must share one."""
    postings = texts.select("text", F.explode(_distinct_words("text")).alias("word"))
    words_by_rarity = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    max_missing_words = F.count("*") - F.ceil(min_similarity * F.count("*"))
    return (
        salted_join(postings, postings.groupBy("word").count(), ["word"], ["text"])
        .groupBy("text")
        .agg(F.slice(words_by_rarity, 1, max_missing_words + 1).alias("rarest"))
        .select("text", F.explode("rarest").alias("word"))
    )


def _distinct_words(text: Column | str) -> Column:
    return F.array_distinct(F.array_remove(F.split(text, " "), ""))
