"""Clean the event log: standardise values, derive dates and flags, and deduplicate events."""

from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger import tuning
from weekledger.functions import vocabulary
from weekledger.functions.dates import date_key, date_of
from weekledger.functions.logic import all_of
from weekledger.functions.numbers import isin_integers, map_integers
from weekledger.operators.keyed import (
    find_missing_keys,
    first_per_absent_key,
    first_per_key,
    column_max,
)
from weekledger.operators.salting import salt_counts
from weekledger.sources import schemas
from weekledger.sources.scratch import materialize, scratch_scope
from weekledger.sources.table import Table

# Rows that match on all of these columns, after normalising the event name, are duplicates.
EVENT_KEY = ("event_timestamp", "job_id", "agent_id", "job_event_name")

# A row with a null key column is never a duplicate, so its raw id is added to keep it unique.
_DEDUP_KEY = (*EVENT_KEY, "_own_id")

_FILE_KEY = ("folder_day", "_file")


def has_event_key() -> Column:
    """Return whether all event key columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in EVENT_KEY)


def _with_dedup_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_own_id", F.when(~has_event_key(), F.col("raw_event_id")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first occurrence, then standardise and flag them.

    The start and completion flags use the untrimmed name, so a whitespace-padded name sets neither,
    and `is_error` is true or null but never false. Published metrics depend on both rules. The
    output includes `is_timeout` and `ingested_at` in addition to the published columns.
    """
    return _standardise_events(
        first_per_key(_prepare_for_dedup(raw), _DEDUP_KEY, ["raw_event_id"])
    )


def _prepare_for_dedup(raw: DataFrame) -> DataFrame:
    """Prepare raw rows for deduplication. The flags let error counts avoid shuffling error text."""
    prepared_cols = {
        "job_event_name": vocabulary.fold("job_event_name"),
        "_padded": vocabulary.is_padded("job_event_name"),
        "is_error": F.when(F.col("error").isNotNull(), True),
        "is_timeout": vocabulary.is_timeout("error"),
    }
    return _with_dedup_key(raw.drop("source_file").withColumns(prepared_cols))


def _standardise_events(deduplicated: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the clean columns. Dates derive from the key here so filters push below the shuffle."""
    event_name = F.col("job_event_name")
    event_date = date_of("event_timestamp")
    derived_cols = {
        "job_status": vocabulary.standard_status("job_status"),
        "agent_type": vocabulary.standard_agent_type("agent_type"),
        "event_date": event_date,
        "date_key": date_key(event_date),
        "error_message": F.col("error"),
        "is_job_start": event_name.isin(*vocabulary.START_NAMES) & ~F.col("_padded"),
        "is_job_complete": event_name.isin(*vocabulary.COMPLETION_NAMES)
        & ~F.col("_padded"),
    }
    return deduplicated.withColumns(derived_cols).select(
        *schemas.FULL_CLEAN_EVENTS.names, *extra_cols
    )


def load_clean_events(raw: DataFrame, table: Table, label: str = "") -> None:
    """Insert events from `raw` that aren't in the clean table. Existing rows are never updated.

    Duplicates share a date and timestamp hash, so the shuffle into output files also deduplicates.
    They are removed in a separate step only if the load is skewed on a timestamp. For large loads,
    previously loaded events are identified by key hash and excluded from that shuffle.
    """
    if table.has(label):
        return
    daily_counts = count_rows_per_day(raw, date_of("event_timestamp"))
    if not table.load_count():
        table.append(_find_new_events(raw, table.read(), daily_counts), label)
        return
    existing = read_events_for_days(table, daily_counts)
    if sum(daily_counts.values()) <= tuning.max_broadcast_rows(table.spark):
        timestamps = F.broadcast(raw.select("event_timestamp"))
        candidate_matches = existing.join(timestamps, "event_timestamp", "left_semi")
        table.append(_find_new_events(raw, candidate_matches, daily_counts), label)
        return
    with scratch_scope(table.spark):
        if overlap_counts := _estimate_overlapping_days(raw, existing, daily_counts):
            raw, existing = _prune_loaded_timestamps(
                raw, existing, daily_counts, overlap_counts
            )
            daily_counts = count_rows_per_day(raw, date_of("event_timestamp"))
        table.append(
            _find_new_events(raw, existing, daily_counts, existing.count()), label
        )


def _find_new_events(
    raw: DataFrame,
    existing: DataFrame,
    daily_counts: Mapping[int, int],
    existing_count: int = 0,
) -> DataFrame:
    """Return the cleaned events from `raw` that aren't in `existing`, partitioned for writing."""
    is_skewed = _has_timestamp_skew(raw, daily_counts)
    new_rows = first_per_absent_key(
        _with_file_layout(_prepare_for_dedup(raw), daily_counts),
        [*_FILE_KEY, *_DEDUP_KEY],
        ["raw_event_id"],
        _with_file_layout(_with_dedup_key(existing), daily_counts),
        gathered_by=() if is_skewed else _FILE_KEY,
        row_count=sum(daily_counts.values()) + existing_count,
    )
    events = _standardise_events(new_rows, "folder_day")
    return _rebalance_for_write(events) if is_skewed else events


def _has_timestamp_skew(df: DataFrame, daily_counts: Mapping[int, int]) -> bool:
    """Return whether any timestamp may have too many rows for a single task."""
    is_large = max(daily_counts.values(), default=0) > tuning.file_rows(df.sparkSession)
    timestamp_hashes = df.select(F.xxhash64("event_timestamp").alias("instant"))
    return is_large and bool(salt_counts(timestamp_hashes, "instant"))


def _estimate_overlapping_days(
    raw: DataFrame, existing: DataFrame, daily_counts: Mapping[int, int]
) -> dict[int, int]:
    """Return incoming plus existing row counts for days that may be at least half loaded already.

    This is a heuristic based on counts and ids. It picks the cheaper plan and never affects results.
    """
    existing_counts = count_rows_per_day(existing, "event_date")
    if not existing_counts:
        return {}
    earlier_rows = raw.where(
        F.col("raw_event_id") <= column_max(existing, "raw_event_id")
    )
    earlier_counts = count_rows_per_day(earlier_rows, date_of("event_timestamp"))
    return {
        day: daily_counts[day] + count
        for day, count in existing_counts.items()
        if 2 * min(count, earlier_counts.get(day, 0)) >= daily_counts[day]
    }


def _prune_loaded_timestamps(
    raw: DataFrame,
    existing: DataFrame,
    daily_counts: Mapping[int, int],
    overlap_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Drop timestamps with no new events from both inputs, for the days in `overlap_counts`.

    Timestamps with new events are broadcast. Days that don't fit the broadcast limit aren't pruned.
    """
    missing_keys = find_missing_keys(
        _hash_dedup_keys(_prepare_for_dedup(_filter_by_date_keys(raw, overlap_counts))),
        _hash_dedup_keys(
            _with_dedup_key(existing.where(isin_integers("date_key", overlap_counts)))
        ),
        gathered_by=() if _has_timestamp_skew(raw, daily_counts) else ["_key_hash"],
        row_count=sum(overlap_counts.values()),
    )
    new_timestamps = materialize(missing_keys.select("event_timestamp").distinct())
    new_counts = count_rows_per_day(new_timestamps, date_of("event_timestamp"))
    days_by_count = sorted(new_counts, key=new_counts.get)
    running_totals = accumulate(map(new_counts.get, days_by_count))
    broadcast_limit = tuning.max_broadcast_rows(raw.sparkSession)
    pruned_days = {
        day
        for day, total in zip(days_by_count, running_totals)
        if total <= broadcast_limit
    }
    unpruned_days = (daily_counts.keys() - overlap_counts.keys()) | (
        new_counts.keys() - pruned_days
    )
    lookup = F.broadcast(
        _filter_by_date_keys(new_timestamps, pruned_days).withColumnRenamed(
            "date_key", "_news_day"
        )
    )

    def prune(df: DataFrame) -> DataFrame:
        joined = _filter_by_date_keys(df, unpruned_days | pruned_days).join(
            lookup, "event_timestamp", "left"
        )
        is_needed = (
            isin_integers("date_key", unpruned_days) | F.col("_news_day").isNotNull()
        )
        return joined.where(is_needed).select(*df.columns)

    return prune(raw), prune(existing)


def _hash_dedup_keys(df: DataFrame) -> DataFrame:
    """Return each row's timestamp and a hash of its dedup key that accounts for null positions.

    Only two events in the same microsecond can collide, with a probability of 1 in 2 ** 64.
    """
    key_hash = F.xxhash64(*_DEDUP_KEY, *map(F.isnull, _DEDUP_KEY))
    return df.select("event_timestamp", key_hash.alias("_key_hash"))


def _filter_by_date_keys(df: DataFrame, date_keys: Collection[int]) -> DataFrame:
    with_date_key = df.withColumn("date_key", date_key(date_of("event_timestamp")))
    return with_date_key.where(isin_integers("date_key", date_keys))


def load_new_events(raw: DataFrame, table: Table) -> None:
    """Incrementally load the rows added since the last call. `raw` must be the full raw table."""
    new_rows, label = table.unseen(raw, "raw_event_id")
    if label:
        load_clean_events(new_rows, table, label)


def compact_clean_events(table: Table) -> None:
    """Compact the clean table's small loads into a single load with a few large files."""
    events = table.read()
    table.compact(
        _rebalance_for_write(
            _with_file_layout(events, count_rows_per_day(events, "event_date"))
        )
    )


def _with_file_layout(df: DataFrame, daily_counts: Mapping[int, int]) -> DataFrame:
    """Add `date_key`, the `folder_day` partition column and a file index within the partition.

    Each day gets its own partition unless the load has few rows for it, as with late-arriving data.
    Those days share day 00 of their month, so that a load doesn't write hundreds of small files.
    """
    min_rows = tuning.min_day_rows(df.sparkSession)
    max_rows = tuning.file_rows(df.sparkSession)
    num_files = map_integers(
        "date_key",
        {day: n // max_rows + 1 for day, n in daily_counts.items() if n >= min_rows},
    )
    day = F.col("date_key")
    folder_day = F.when(num_files.isNull(), day - day % 100).otherwise(day)
    file_index = F.pmod(F.xxhash64("event_timestamp"), F.coalesce(num_files, F.lit(1)))
    with_date_key = df.withColumn("date_key", date_key(date_of("event_timestamp")))
    return with_date_key.withColumns(dict(zip(_FILE_KEY, (folder_day, file_index))))


def _rebalance_for_write(events: DataFrame) -> DataFrame:
    """Rebalance by `folder_day` for writing. Adaptive query execution splits large partitions."""
    return events.hint("rebalance", "folder_day").sortWithinPartitions(
        "folder_day", "date_key"
    )


def count_rows_per_day(df: DataFrame, date_col: Column | str) -> dict[int, int]:
    """Collect the row count per date key. The result size is bounded by the number of days."""
    return dict(df.groupBy(date_key(date_col)).count().collect())


def read_events_for_days(table: Table, date_keys: Collection[int]) -> DataFrame:
    """Read the clean events for the given days, using partition pruning."""
    partitions = {*date_keys, *(key - key % 100 for key in date_keys)}
    return table.read().where(
        isin_integers("folder_day", partitions) & isin_integers("date_key", date_keys)
    )


def filter_by_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive date range, pruning partitions if `folder_day` is present."""
    if "folder_day" in df.columns:
        start_key, end_key = (
            day.year * 10000 + day.month * 100 + day.day
            for day in (start_date, end_date)
        )
        folder_day = F.col("folder_day")
        df = df.where(
            folder_day.between(start_key, end_key)
            | (folder_day == start_key - start_date.day)
        )
    return df.where(F.col("event_date").between(start_date, end_date))
