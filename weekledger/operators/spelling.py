"""Find the most frequent word within two edits of each word, without an all-pairs comparison.

A *pattern* is a word with one or two gaps, each a wildcard for zero or one character. Words that
share a pattern with k gaps are within edit distance k, so only the top-ranked word per pattern
is a candidate. Conversely, the first edit between two words can be placed at the end of their
common prefix, and the last at the start of their common suffix. Gaps are placed only at these
*branch points*, of which even a very long word has few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize

_MAX_DISTANCE = 2


def suggest_corrections(word_counts: DataFrame) -> DataFrame:
    """Suggest a more frequent word within Levenshtein distance 2 for each word that has one.

    `word_counts` has one row per `word` with its `count`. The result adds `suggestion`,
    `suggestion_count` and `distance`. The most frequent candidate is chosen, with ties broken by
    edit distance, then by code point order.
    """
    patterns = materialize(
        _generate_gap_patterns(_with_branch_offsets(materialize(word_counts)))
    )
    best_per_pattern = patterns.groupBy("pattern").agg(
        F.min_by("word", F.struct(-F.col("count"), "word")).alias("suggestion"),
        F.max("count").alias("suggestion_count"),
    )
    sort_key = F.struct(-F.col("suggestion_count"), "distance", "suggestion")
    best_suggestion = F.min_by(
        F.struct("suggestion", "suggestion_count", "distance"), sort_key
    )
    return (
        salted_join(patterns, best_per_pattern, ["pattern"], ["word"])
        .where(F.col("suggestion_count") > F.col("count"))
        .withColumn("distance", F.levenshtein("word", "suggestion", _MAX_DISTANCE))
        .groupBy("word", "count")
        .agg(best_suggestion.alias("choice"))
        .select("word", "count", "choice.*")
    )


def _with_branch_offsets(words: DataFrame) -> DataFrame:
    """Add the `forward` and `backward` offsets at which each word diverges from another word."""
    words = words.withColumn("word_hash", F.xxhash64("word"))
    is_backward = F.col("is_backward")
    prefix_len = F.col("read")
    word_len = F.length("word")
    prefixes = (
        words.withColumn("is_backward", F.explode(F.lit([False, True])))
        .withColumn(
            "text", F.when(is_backward, F.reverse("word")).otherwise(F.col("word"))
        )
        .withColumn("read", F.explode(F.sequence(F.lit(0), word_len)))
        .select(
            "word_hash",
            is_backward,
            F.when(is_backward, word_len - prefix_len)
            .otherwise(prefix_len)
            .alias("offset"),
            F.xxhash64(is_backward, F.left("text", prefix_len)).alias("stem"),
            F.xxhash64(F.substr("text", prefix_len + 1, F.lit(1))).alias("next"),
        )
    )
    stems = prefixes.groupBy("stem").agg(
        (F.min("next") != F.max("next")).alias("forks")
    )
    branch_offsets = (
        salted_join(
            prefixes, stems.where("forks"), ["stem"], ["word_hash"], "left_semi"
        )
        .groupBy("word_hash")
        .agg(
            F.collect_list(F.when(~is_backward, F.col("offset"))).alias("forward"),
            F.collect_list(F.when(is_backward, F.col("offset"))).alias("backward"),
        )
    )
    return words.join(branch_offsets, "word_hash")


def _generate_gap_patterns(words: DataFrame) -> DataFrame:
    """Generate each word's patterns whose first gap starts at a forward branch point."""
    start, end = F.col("start"), F.col("end")

    def slice_word(offset: Column | int, stop: Column) -> Column:
        return F.substr("word", F.lit(offset) + 1, stop - offset)

    def build_pattern(middle: Column) -> Column:
        head = slice_word(0, start)
        tail = slice_word(end, F.length("word"))
        return F.struct(head.alias("head"), middle.alias("middle"), tail.alias("tail"))

    one_gap_pattern = F.when(
        end - start <= 1, build_pattern(F.lit(None).cast("string"))
    )
    two_gap_patterns = [
        F.when(
            start + left_gap <= end - right_gap,
            build_pattern(slice_word(start + left_gap, end - right_gap)),
        )
        for left_gap in (0, 1)
        for right_gap in (0, 1)
    ]
    # If words differ only by insertions, the backward branch point can precede the forward one.
    end_offsets = F.array_union("backward", F.sequence(start, start + _MAX_DISTANCE))
    return (
        words.withColumn("start", F.explode("forward"))
        .withColumn("end", F.explode(end_offsets))
        .where(end.between(start, F.length("word")))
        .select(
            "word",
            "count",
            F.explode(F.array(one_gap_pattern, *two_gap_patterns)).alias("pattern"),
        )
        .where(F.col("pattern").isNotNull())
    )
