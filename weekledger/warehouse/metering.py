"""Meter readings: the running total of lines of code (LOC) per job and agent type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.functions.dates import date_key, date_of
from weekledger.functions.numbers import to_wide_decimal
from weekledger.functions.vocabulary import TRANSFORMATION, standard_agent_type
from weekledger.operators.keyed import last_per_key
from weekledger.operators.merge import upsert
from weekledger.sources import schemas
from weekledger.sources.merged import COMPACT_AFTER, MergedTable
from weekledger.sources.table import Table

METER_KEY = ("job_id", "agent_type")

# The latest reading is chosen by timestamp; ties go to the most recently loaded row.
READING_ORDER = ("event_timestamp", "raw_loc_id")


def standardise_readings(raw: DataFrame) -> DataFrame:
    """Drop readings with a null amount and standardise `agent_type` so variants share a meter."""
    with_amount = raw.where(F.col("metered_amount").isNotNull())
    return with_amount.withColumn("agent_type", standard_agent_type("agent_type"))


def latest_readings(raw: DataFrame, *also: str) -> DataFrame:
    """Return the latest reading per meter. A null job or agent type is a separate key value."""
    return as_agent_loc(
        last_per_key(standardise_readings(raw), METER_KEY, READING_ORDER), *also
    )


def as_agent_loc(readings: DataFrame, *also: str) -> DataFrame:
    """Project readings to the `AGENT_LOC` schema, plus any extra columns named in `also`."""
    event_date = date_of("event_timestamp")
    with_dates = readings.withColumns(
        {"event_date": event_date, "date_key": date_key(event_date)}
    )
    return with_dates.select(*schemas.AGENT_LOC.names, *also)


def filter_transformed_readings(readings: DataFrame) -> DataFrame:
    """Filter standardised readings to the transformation agent type and a non-null `job_id`."""
    return readings.where(
        (F.col("agent_type") == TRANSFORMATION) & F.col("job_id").isNotNull()
    )


def sum_billed_lines(meters: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the transformed `lines` per job from the output of `union_with_adopted`.

    Equivalent to summing `MeterReadingStore.upserted` per job, but with one aggregation and no join.
    """
    latest = to_wide_decimal(F.max("latest")["metered_amount"])
    lines = F.coalesce(
        latest * F.greatest(F.count("adopted"), F.lit(1)),
        F.sum(to_wide_decimal("adopted")),
    )
    return (
        filter_transformed_readings(meters)
        .groupBy("job_id", *extra_keys)
        .agg(lines.alias("lines"))
    )


class MeterReadingStore(MergedTable):
    """A store of the latest meter readings, written by both batch and streaming loads.

    Each load appends one row per meter with new readings and leaves the others unchanged. Legacy
    rows are stored separately in `adopted`, so the result doesn't depend on when they are imported.
    """

    def __init__(
        self, table: Table, adopted: Table, compact_after: int = COMPACT_AFTER
    ):
        super().__init__(table, compact_after)
        self.adopted = adopted

    def parts(self, df: DataFrame) -> DataFrame:
        return self._as_parts(standardise_readings(df))

    def merge(self, partials: DataFrame) -> DataFrame:
        by_meter = partials.groupBy(*METER_KEY)
        return by_meter.agg(
            F.min("first").alias("first"), F.max("latest").alias("latest")
        )

    def present(self, merged: DataFrame) -> DataFrame:
        """Return the latest reading per meter, including meters with null keys."""
        return as_agent_loc(merged.select(*METER_KEY, "latest.*"))

    def load(self, raw: DataFrame) -> None:
        """Incrementally load the latest new reading per meter. `raw` must be the full raw table."""
        new_rows, label = self.table.unseen(raw, "raw_loc_id")
        if label:
            latest = last_per_key(
                standardise_readings(new_rows), METER_KEY, READING_ORDER
            )
            self._append(self._as_parts(latest), label)

    def adopt(self, legacy_readings: DataFrame) -> None:
        """Import a legacy system's latest-reading table. Subsequent calls are no-ops."""
        self.adopted.append(legacy_readings, "adopted")

    def under_first_agent(self) -> DataFrame:
        """Return the same rows as `read`, but with the first `agent_id` stored for each meter."""
        latest = F.col("latest").withField("agent_id", F.col("first.agent_id"))
        return self.present(self._merged().withColumn("latest", latest))

    def upserted(self) -> DataFrame:
        """Return the legacy rows upserted with the latest readings, plus each row's merge `action`.

        A matched row keeps its agent and takes the reading's amount and date, even if it is older.
        Null keys never match, so those meters are inserted alongside legacy rows with the same key.
        """
        if not self.adopted.load_count():
            return self.under_first_agent().withColumn("action", F.lit("inserted"))
        return upsert(
            self.adopted.read(), self.under_first_agent(), METER_KEY, keep=["agent_id"]
        )

    def billed(self) -> DataFrame:
        """Return the transformation amounts in `upserted` summed per job, as used by the review."""
        per_job = sum_billed_lines(
            union_with_adopted(self.table.read(), self.adopted.read())
        )
        agent_type = F.lit(TRANSFORMATION).alias("agent_type")
        return per_job.select(
            "job_id", agent_type, F.col("lines").alias("metered_amount")
        )

    @staticmethod
    def _as_parts(readings: DataFrame) -> DataFrame:
        first_fields, latest_fields = (
            schemas.METERS[name].dataType.names for name in ("first", "latest")
        )
        structs = {"first": F.struct(*first_fields), "latest": F.struct(*latest_fields)}
        return readings.withColumns(structs).select(*schemas.METERS.names)


def union_with_adopted(partials: DataFrame, adopted: DataFrame) -> DataFrame:
    """Union the stored partial aggregates with the legacy rows, as input to `sum_billed_lines`."""
    legacy_amounts = adopted.select(
        *METER_KEY, F.col("metered_amount").alias("adopted")
    )
    return partials.select(*METER_KEY, "latest").unionByName(
        legacy_amounts, allowMissingColumns=True
    )
