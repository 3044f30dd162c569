"""Error rates, error signatures and per-agent error scorecards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.dates import week_start
from weekledger.functions.numbers import percent
from weekledger.functions.vocabulary import fold
from weekledger.operators.salting import salted_join
from weekledger.reports.facts import count_jobs_where
from weekledger.sources.scratch import materialize

# Matches a whole ASCII alphanumeric token containing a digit. Anchoring the match at the start of
# the token keeps the search linear in the length of the text.
NUMBER_OR_ID_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def weekly_error_rates(events: DataFrame) -> DataFrame:
    """Compute error rates, timeouts, and affected jobs and accounts per week and agent type."""
    account_if_error = F.when(F.col("is_error"), F.col("account_id"))
    return (
        events.groupBy(week_start("event_date").alias("week_start"), "agent_type")
        .agg(
            F.count("*").alias("events"),
            F.count("is_error").alias("errors"),
            F.count_if("is_timeout").alias("timeouts"),
            F.count_distinct("job_id").alias("jobs"),
            count_jobs_where("is_error").alias("jobs_with_errors"),
            F.count_distinct(account_if_error).alias("accounts_with_errors"),
        )
        .withColumn("error_rate_pct", percent("errors", "events"))
    )


def extract_error_signature(error: Column | str) -> Column:
    """Return the normalised first line of the error, with numbers and IDs replaced by '#'."""
    return fold(
        F.regexp_replace(F.substring_index(error, "\n", 1), NUMBER_OR_ID_PATTERN, "#")
    )


def summarise_error_signatures(events: DataFrame) -> DataFrame:
    """Aggregate event, message, job and account counts and first/last seen times per signature."""
    errors = events.where(F.col("error_message").isNotNull())
    return errors.groupBy(
        extract_error_signature("error_message").alias("signature")
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("error_message").alias("messages"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.min("raw_event_id").alias("example_raw_event_id"),
    )


def build_agent_scorecard(
    events: DataFrame, min_score: float = 4, min_errors: int = 5
) -> DataFrame:
    """Compare each agent's error rate with that of its peers, per agent type.

    `score` is the two-proportion z statistic, or null where it is undefined. `is_suspect` is true
    if the agent reaches both the `min_score` and `min_errors` thresholds.
    """
    n_events = F.col("events")
    n_errors = F.col("errors")
    agent_totals = materialize(
        events.dropna(subset=["agent_id", "agent_type"])
        .groupBy("agent_id", "agent_type")
        .agg(F.count("*").alias("events"), F.count("is_error").alias("errors"))
    )
    type_totals = agent_totals.groupBy("agent_type").agg(
        F.sum(n_events).alias("type_events"), F.sum(n_errors).alias("type_errors")
    )
    peer_events = F.nullif(F.col("type_events") - n_events, F.lit(0))
    peer_rate = (F.col("type_errors") - n_errors) / peer_events
    pooled_rate = F.col("type_errors") / F.col("type_events")
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_events + 1 / peer_events)
    )
    z_score = F.try_divide(n_errors / n_events - peer_rate, standard_error)
    return salted_join(agent_totals, type_totals, ["agent_type"], ["agent_id"]).select(
        *agent_totals.columns,
        (peer_rate * n_events).alias("expected_errors"),
        z_score.alias("score"),
        F.coalesce(
            (z_score >= min_score) & (n_errors >= min_errors), F.lit(False)
        ).alias("is_suspect"),
    )
