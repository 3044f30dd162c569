"""Clustering of free-text error messages by root cause.

Errors are normalized in three steps. The *template* is the full message with stack frames removed
and numbers, ids, paths and quoted values masked. The *wording* also masks one identifier that
varies in the data, such as a module name. The *cause* is the cluster that the wording belongs to.

Two wordings are linked if they share most of their concepts (keywords, with common ones translated
to English), or if they repeatedly co-occur in the same job, agent and stage. Clusters that match
the glossary take their name from it; the rest are named after one of their wordings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.analytics.errors import NUMBER_OR_ID_PATTERN
from weekledger.functions.dates import week_start
from weekledger.functions.numbers import percent_change
from weekledger.functions.trends import Trend
from weekledger.models.concepts import GLOSSARY, extract_concepts
from weekledger.operators.components import component_roots
from weekledger.operators.cooccurrence import cooccurrence_links
from weekledger.operators.salting import salted_join
from weekledger.operators.similarity import similarity_links
from weekledger.sources.scratch import materialize

NO_MESSAGE = "no message"

# A word is treated as an identifier if at least this many variants occur in the same context.
MIN_VARIANTS = 3
MIN_WORDS_WITH_NAME = 3

# Two wordings are linked if they co-occur in this many episodes, and in half of either's episodes.
MIN_SHARED_EPISODES = 3
_EPISODE_KEYS = ("job_id", "agent_id", "agent_type", "event_date")

_STACK_FRAME_PATTERN = r'(?m)^[ \t]++(at |File "|\.\.\. \d++ more).*+'
_CAMEL_CASE_BOUNDARY_PATTERN = r"(?<=[a-z])(?=[A-Z][a-z])"
_QUOTED_OR_PATH_PATTERN = r'"[^"\n]*+"|(?<!\S)[^\s/\\]*+[/\\]\S*+'
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}#]++"


def error_template(error: Column | str) -> Column:
    """Normalize an error to lowercase, single-spaced words, masking variable values with '#'."""
    text = F.regexp_replace(error, _STACK_FRAME_PATTERN, "")
    text = F.regexp_replace(
        F.regexp_replace(text, _QUOTED_OR_PATH_PATTERN, "#"), NUMBER_OR_ID_PATTERN, "#"
    )
    text = F.lower(F.regexp_replace(text, _CAMEL_CASE_BOUNDARY_PATTERN, " "))
    return F.trim(F.regexp_replace(text, _SEPARATOR_PATTERN, " "))


def label_errors(
    events: DataFrame, glossary: Mapping[str, str] = GLOSSARY
) -> DataFrame:
    """Return each error event's id, job, account and date, labelled with `wording` and `cause`."""
    errors = materialize(
        events.where(F.col("error_message").isNotNull()).select(
            "raw_event_id",
            "job_id",
            "account_id",
            "event_date",
            error_template("error_message").alias("template"),
            F.when(F.col("job_id").isNotNull(), F.xxhash64(*_EPISODE_KEYS)).alias(
                "episode"
            ),
        )
    )
    wordings = materialize(
        _with_concepts(
            _generalize_templates(errors.select("template").distinct()), glossary
        )
    )
    enriched = materialize(
        salted_join(errors, wordings, ["template"], ["raw_event_id"]).drop("template")
    )
    links = similarity_links(wordings.select("text").distinct()).union(
        _link_cooccurring_errors(enriched)
    )
    cluster_names = _assign_cluster_names(
        wordings, component_roots(links).toDF("text", "root")
    )
    labelled = salted_join(enriched, cluster_names, ["text"], ["raw_event_id"])
    cause = F.coalesce("known_cause", "cluster_name").alias("cause")
    return labelled.select(
        "raw_event_id", "job_id", "account_id", "event_date", "wording", cause
    )


def weekly_causes(
    events: DataFrame, glossary: Mapping[str, str] = GLOSSARY
) -> DataFrame:
    """Count errors, jobs, accounts and wordings by week and cause, with week-over-week change."""
    trend = Trend(["week_start"], F.year("week_start"), keys=["cause"])
    is_consecutive_week = F.datediff("week_start", trend.previous("week_start")) == 7
    return (
        label_errors(events, glossary)
        .groupBy(week_start("event_date").alias("week_start"), "cause")
        .agg(
            F.count("*").alias("errors"),
            F.count_distinct("job_id").alias("jobs"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct("wording").alias("wordings"),
            F.min_by("wording", "raw_event_id").alias("example_wording"),
            F.min("raw_event_id").alias("example_raw_event_id"),
        )
        .withColumn(
            "last_week_errors", F.when(is_consecutive_week, trend.previous("errors"))
        )
        .fillna(0, ["last_week_errors"])
        .withColumn("errors_pct", percent_change("errors", "last_week_errors"))
        .withColumn("is_new_cause", trend.previous("week_start").isNull())
    )


def _generalize_templates(templates: DataFrame) -> DataFrame:
    """Derive each template's `wording` by masking its most variable word, if any, with '*'."""
    words = F.split("template", " ")
    # Word hashes are combined with XOR, so XORing one out gives the hash of its full context.
    hashes = F.transform(words, lambda word, pos: F.xxhash64(pos, word))
    fingerprint = F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    word_contexts = materialize(
        templates.select(fingerprint.alias("fingerprint"), words.alias("words"))
        .where(F.size("words") >= MIN_WORDS_WITH_NAME)
        .select("fingerprint", F.posexplode("words").alias("place", "word"))
        .withColumn(
            "context", F.col("fingerprint").bitwiseXOR(F.xxhash64("place", "word"))
        )
        .drop("word")
    )
    variant_counts = (
        word_contexts.groupBy("context").count().where(F.col("count") >= MIN_VARIANTS)
    )
    mask_positions = (
        salted_join(word_contexts, variant_counts, ["context"], ["fingerprint"])
        .groupBy("fingerprint")
        .agg(F.max_by("place", F.struct("count", "place")).alias("name_place"))
    )
    masked = F.transform(
        words, lambda word, pos: F.when(pos == F.col("name_place"), "*").otherwise(word)
    )
    return (
        templates.withColumn("fingerprint", fingerprint)
        .join(mask_positions, "fingerprint", "left")
        .select("template", F.array_join(masked, " ").alias("wording"))
    )


def _extract_root_exception() -> Column:
    """Return the last exception in a "caused by" chain, which is the root cause."""
    return F.substring_index("wording", "caused by ", -1)


def _with_concepts(wordings: DataFrame, glossary: Mapping[str, str]) -> DataFrame:
    """Add each wording's concepts as `text` and its glossary match as `known_cause`."""
    matches = [
        F.when(F.col("text").rlike(pattern), cause)
        for cause, pattern in glossary.items()
    ]
    known_cause = F.coalesce(F.when(F.col("wording") == "", NO_MESSAGE), *matches)
    text = F.coalesce(
        F.nullif(extract_concepts(_extract_root_exception()), F.lit("")), "wording"
    )
    return wordings.withColumn("text", text).withColumn("known_cause", known_cause)


def _link_cooccurring_errors(errors: DataFrame) -> DataFrame:
    """Link texts that usually co-occur in the same episode (job, agent, stage and day)."""
    occurrences = errors.where(F.col("episode").isNotNull() & (F.col("text") != ""))
    return cooccurrence_links(
        occurrences.select("text", "episode"), MIN_SHARED_EPISODES
    )


def _assign_cluster_names(wordings: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each text a `cluster_name`.

    Use the cluster's known cause if it has exactly one, otherwise its shortest root exception that
    has no glossary match.
    """
    clustered = salted_join(wordings, roots, ["text"], ["template"], "left")
    clustered = materialize(clustered.withColumn("root", F.coalesce("root", "text")))
    unique_cause = F.when(
        F.min("known_cause") == F.max("known_cause"), F.min("known_cause")
    )
    sort_key = F.when(
        F.isnull("known_cause"),
        F.struct(F.length(_extract_root_exception()), _extract_root_exception()),
    )
    name = F.coalesce(
        unique_cause, F.min_by(_extract_root_exception(), sort_key)
    ).alias("cluster_name")
    texts = clustered.select("text", "root").distinct()
    return salted_join(texts, clustered.groupBy("root").agg(name), ["root"], ["text"])
