"""Plans that run data quality checks on incoming data."""

from pyspark.sql import DataFrame, SparkSession

from weekledger.audits import constraints, deliveries, ids, values
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source
from weekledger.warehouse.feeds import EVENT_FEED, FEEDS, LOC_FEED


def landing_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count deliveries, accepted lines and rejected lines per landed file."""
    inputs = Inputs(spark, source)
    event_audit, loc_audit = (
        deliveries.audit_files(inputs.lines(feed), feed) for feed in FEEDS
    )
    return event_audit.unionByName(loc_audit)


def landed_field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List the fields and JSON types in landed event lines to detect upstream schema drift."""
    return values.detect_schema_drift(Inputs(spark, source).lines(EVENT_FEED))


def raw_column_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each string column of both raw tables against its declared width and id format."""
    inputs = Inputs(spark, source)
    event_profile = values.profile_columns(inputs.raw_events, EVENT_FEED.raw_table)
    return event_profile.unionByName(
        values.profile_columns(inputs.raw_loc, LOC_FEED.raw_table)
    )


def duplicate_event_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find events delivered more than once and report where the duplicates differ."""
    return deliveries.find_duplicate_keys(Inputs(spark, source).raw_events)


def event_row_reconciliation(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile raw row counts per load date into duplicate, out-of-range and reported rows."""
    return deliveries.reconcile_row_counts(Inputs(spark, source).raw_events, period)


def source_file_replays(spark: SparkSession, source: Source) -> DataFrame:
    """Report the origin of each source file's duplicates and whether it was fully replayed."""
    return deliveries.detect_file_replays(Inputs(spark, source).raw_events)


def ingestion_lag_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ingestion lag per feed and load date."""
    inputs = Inputs(spark, source)
    return deliveries.compute_ingestion_lag(
        {EVENT_FEED.name: inputs.raw_events, LOC_FEED.name: inputs.raw_loc}
    )


def spelling_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each raw spelling of status, agent type and event name to its normalised value."""
    inputs = Inputs(spark, source)
    return values.list_spelling_variants(inputs.raw_events, inputs.raw_loc)


def agent_type_typo_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely misspellings of agent types and suggest a correction for each."""
    inputs = Inputs(spark, source)
    return values.find_agent_type_typos(inputs.raw_events, inputs.raw_loc)


def padded_name_undercount(spark: SparkSession, source: Source) -> DataFrame:
    """Count the weekly starts and completions that the review misses due to padded event names."""
    return values.measure_padding_undercount(Inputs(spark, source).events)


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count unique key, not-null and column width violations per input table."""
    inputs = Inputs(spark, source)
    return (
        constraints.count_violations(inputs.raw_events, constraints.RAW_EVENTS)
        .unionByName(constraints.count_violations(inputs.raw_loc, constraints.RAW_LOC))
        .unionByName(
            constraints.count_violations(
                inputs.stored_loc, constraints.STORED_LOC_CONSTRAINTS
            )
        )
    )


def feed_silences(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find gaps of six hours or more in each feed, and any gap that is still open."""
    inputs = Inputs(spark, source)
    event_gaps, loc_gaps = (
        deliveries.find_feed_gaps(inputs.raw(feed), feed, period.as_of)
        for feed in FEEDS
    )
    return event_gaps.unionByName(loc_gaps)


def id_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Map ids with dropped leading zeros, added dashes or changed case to their canonical form."""
    return ids.find_id_variants(Inputs(spark, source).raw_events)


def id_variant_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts and jobs per week that the review double-counts due to id variants."""
    return ids.measure_variant_overcount(Inputs(spark, source).events)


def job_account_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find jobs with conflicting accounts, showing the attributed and the most likely account."""
    return ids.find_account_conflicts(Inputs(spark, source).events)
