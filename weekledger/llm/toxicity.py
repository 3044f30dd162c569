"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

A text's *evidence* is the sum of its term matches (`mentions`), each weighted by context and halved
per edit. Long texts produce fuzzy matches by chance, so misspellings and stems count only above the
baseline for a clean text of the same length. A logistic function maps evidence to a score. The
terms, an allowlist of similar but harmless words, the baseline rate and the logistic coefficients
are learned from labelled documents.

Scoring takes a single pass over the texts, with no shuffle.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.lexicon import STEM_WILDCARD
from weekledger.llm.mentions import WORD_PATTERN, find_mentions
from weekledger.llm.staging import stage
from weekledger.llm.texts import null_to_empty
from weekledger.sources.scratch import scratch_scope

WEIGHT_PER_EDIT = 0.5
LEARNED_STEM_WEIGHT = 0.5
STEM_LENGTHS = range(4, 11)
MIN_WORD_PRECISION = 0.9
MIN_STEM_PRECISION = 0.75

_MINHASHES_PER_TEXT = 8
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Scoring parameters. By default, two untargeted terms or one targeted term flag a text."""

    terms: frozenset[str]
    harmless: frozenset[str] = frozenset()
    stem_weight: float = 1.0
    """Weight of a stem match. Training lowers it if it learns stems, which are less reliable."""
    chance: float = 0.0
    """Baseline evidence per code point from inexact mentions in clean text."""
    intercept: float = -3.0
    slope: float = 4.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `mentions` and `score` (0 to 1) columns for each `text`.

    The score depends only on the text. Null and empty texts get the minimum score.
    """
    with_mentions = docs.withColumn(
        "mentions", find_mentions("text", model.terms, model.harmless)
    )
    return with_mentions.withColumn("score", _score(F.col("mentions"), model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.where(
        _score(find_mentions("text", model.terms, model.harmless), model) < threshold
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Collection[str] = (),
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled ids, sampled by hash.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels and ids are ignored, and an id or text
    with conflicting labels is treated as toxic. The model contains `known_terms` plus at most
    `max_terms` each of learned words, stems and allowlisted words. With no training examples, it
    keeps the default coefficients.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        examples = stage(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
        terms = _learn_toxic_terms(_drop_near_duplicates(examples), max_terms)
        model = ToxicityModel(frozenset(terms | {term.lower() for term in known_terms}))
        if any(term.endswith(STEM_WILDCARD) for term in terms):
            model = replace(model, stem_weight=LEARNED_STEM_WEIGHT)
        mentions = find_mentions("text", model.terms, ()).alias("all")
        matches = stage(
            examples.select("toxic", F.length("text").alias("length"), mentions)
        )
        return _calibrate_model(
            replace(model, harmless=_learn_allowlist(matches, max_terms)), matches
        )


def _sum_mention_weights(mentions: Column, model: ToxicityModel) -> Column:
    """Return the total mention weights as an array of [exact, inexact]."""

    def add_mention(acc: Column, mention: Column) -> Column:
        is_stem = mention["term"].endswith(STEM_WILDCARD)
        distance = mention["distance"]
        similarity = F.when(is_stem, model.stem_weight).otherwise(
            F.pow(WEIGHT_PER_EDIT, distance)
        )
        weight = mention["context"] * similarity
        exact_weight = F.when(mention["word"] == mention["term"], weight).otherwise(0)
        return F.array(acc[0] + exact_weight, acc[1] + (weight - exact_weight))

    return F.aggregate(mentions, F.lit([0.0, 0.0]).cast("array<double>"), add_mention)


def _log_evidence(mentions: Column, length: Column, model: ToxicityModel) -> Column:
    exact, inexact = (_sum_mention_weights(mentions, model)[i] for i in range(2))
    return F.log1p(exact + F.greatest(inexact - model.chance * length, F.lit(0)))


def _score(mentions: Column, model: ToxicityModel) -> Column:
    log_evidence = _log_evidence(mentions, F.length(null_to_empty("text")), model)
    return 1 / (1 + F.exp(-(model.intercept + model.slope * log_evidence)))


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep approximately one text from each group of near-duplicates.

    Otherwise every word of a repeated toxic text would look toxic. A text's MinHash signature is
    the smallest hashes of its word trigrams. It is kept if, for most of those hashes, it has the
    lowest text hash among the texts that share them.
    """
    hashed = examples.withColumn("number", F.xxhash64("text"))
    words = F.col("words")
    trigram_hashes = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    signature = F.slice(
        F.array_distinct(F.sort_array(trigram_hashes)), 1, _MINHASHES_PER_TEXT
    )
    representatives = (
        hashed.select("number", _extract_words().alias("words"))
        .select("number", F.explode(F.array(signature)).alias("marks"))
        .select(
            "number", F.size("marks").alias("owned"), F.explode("marks").alias("mark")
        )
        .groupBy("mark")
        .agg(
            F.min("number").alias("number"), F.min_by("owned", "number").alias("owned")
        )
        .groupBy("number", "owned")
        .count()
        .where(2 * F.col("count") > F.col("owned"))
    )
    return hashed.join(representatives, "number", "left_semi")


def _learn_toxic_terms(examples: DataFrame, max_terms: int) -> set[str]:
    """Learn words that predict toxicity, plus stems that pool words too rare to test alone."""
    # A bitmap of text hashes verifies that a stem's words don't all come from the same text.
    text_stats = F.lit(1).alias("texts"), F.expr(
        "shiftleft(1L, pmod(hash(text), 64))"
    ).alias("bits")
    aggs = [F.sum(name).alias(name) for name in ("toxic", "texts")]
    aggs.append(F.bit_or("bits").alias("bits"))
    word_counts = stage(
        examples.select(
            "toxic", *text_stats, F.array_distinct(_extract_words()).alias("words")
        )
        .withColumn("term", F.explode("words"))
        .groupBy("term")
        .agg(*aggs)
    )
    toxic_words = _select_significant_terms(word_counts, MIN_WORD_PRECISION, max_terms)
    stem = F.concat(F.left("term", "length"), F.lit(STEM_WILDCARD))
    stem_counts = stage(
        word_counts.where(~F.col("term").isin(*toxic_words))
        .withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .where(F.length("term") >= F.col("length"))
        .groupBy(stem.alias("term"))
        .agg(*aggs)
    )
    return toxic_words.keys() | _prune_redundant_stems(
        _select_significant_terms(stem_counts, MIN_STEM_PRECISION, max_terms)
    )


def _select_significant_terms(
    counts: DataFrame, min_precision: float, max_terms: int
) -> dict[str, int]:
    """Return the `toxic` count of each statistically significant term that meets `min_precision`.

    The Chernoff bound on the p-value must be below 1 / the number of candidates.
    """
    candidates = counts.where(F.bit_count("bits") >= 3)
    num_tests, toxic, total = candidates.agg(
        F.count("*"), F.sum("toxic"), F.sum("texts")
    ).first()
    if not toxic or toxic >= min_precision * total:
        return {}

    def weighted_log_ratio(count: Column, base_rate: float) -> Column:
        return F.coalesce(
            count * F.log(count / (F.col("texts") * base_rate)), F.lit(0.0)
        )

    log_likelihood_ratio = weighted_log_ratio(F.col("toxic"), toxic / total)
    log_likelihood_ratio += weighted_log_ratio(
        F.col("texts") - F.col("toxic"), 1 - toxic / total
    )
    is_precise = F.col("toxic") >= min_precision * F.col("texts")
    significant = candidates.where(
        is_precise & (log_likelihood_ratio > math.log(num_tests))
    )
    return dict(
        significant.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", "toxic")
        .take(max_terms)
    )


def _prune_redundant_stems(counts: dict[str, int]) -> set[str]:
    """Drop stems whose matches are almost all covered by a longer stem."""
    redundant = {
        shorter
        for stem, count in counts.items()
        if count
        >= MIN_WORD_PRECISION * counts.get(shorter := stem[:-2] + STEM_WILDCARD, 0)
    }
    return counts.keys() - redundant


def _learn_allowlist(matches: DataFrame, max_words: int) -> frozenset[str]:
    """Return inexactly matched words that occur in multiple texts, at least half of them clean."""
    inexact_words = F.filter("all", lambda mention: mention["word"] != mention["term"])[
        "word"
    ]
    allowed = (
        matches.select(
            "toxic", F.explode(F.array_distinct(inexact_words)).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("texts"), F.avg("toxic").alias("share"))
        .where((F.col("texts") > 1) & (F.col("share") <= 0.5))
    )
    return frozenset(
        row.word for row in allowed.orderBy(F.desc("texts"), "word").take(max_words)
    )


def _calibrate_model(model: ToxicityModel, matches: DataFrame) -> ToxicityModel:
    """Estimate the baseline match rate and fit the logistic coefficients by damped Newton steps.

    The default coefficients act as a weak prior. Toxic texts with no evidence are excluded: they
    can't be detected, and would flatten the curve until weak evidence is classified as toxic.
    """
    mentions = F.filter("all", lambda mention: ~mention["word"].isin(*model.harmless))
    rate = F.try_divide(
        F.sum(_sum_mention_weights(mentions, model)[1]), F.sum("length")
    )
    model = replace(
        model, chance=round(matches.where("toxic = 0").agg(rate).first()[0] or 0.0, 10)
    )
    log_evidence = F.round(_log_evidence(mentions, F.col("length"), model), 2).alias(
        "level"
    )
    examples = matches.select(log_evidence, "toxic").where("level > 0 OR toxic = 0")
    histogram = sorted(
        examples.groupBy("level").agg(F.sum("toxic"), F.count("*")).collect()
    )
    levels, positives, totals = np.array(histogram, float).reshape(-1, 3).T
    features = np.column_stack([np.ones(len(levels)), levels])
    weights = prior = np.array([model.intercept, model.slope])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (totals * probs - positives) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * totals * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(2), gradient)
        weights = weights - step / max(np.linalg.norm(step), 1)
    return replace(model, intercept=float(weights[0]), slope=float(weights[1]))
