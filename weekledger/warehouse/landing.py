"""Feed ingestion: append accepted lines to the raw table and quarantine rejected ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.keyed import column_max, column_min
from weekledger.sources.folders import exists
from weekledger.sources.inputs import has_input
from weekledger.sources.scratch import cached
from weekledger.sources.table import Table
from weekledger.sources.text_files import ingest_new_files
from weekledger.warehouse.feeds import Feed, is_accepted, validate_lines
from weekledger.warehouse.layout import Warehouse


def land_feed(feed: Feed, warehouse: Warehouse) -> None:
    """Ingest a feed from the input directory, given as either a table of lines or text files."""
    spark = warehouse.spark
    text_dir = f"{warehouse.input_dir}/{feed.name}"
    if warehouse.input_dir and exists(spark, text_dir):
        if has_input(spark, warehouse.input_dir, feed.lines_table):
            raise ValueError(
                f"Line ids of {feed.lines_table} and of {text_dir} would collide."
            )
        ingest_new_files(text_dir, warehouse.collected_lines(feed))
    land_lines(warehouse.arrived_lines(feed), feed, warehouse)


def land_lines(lines: DataFrame, feed: Feed, warehouse: Warehouse) -> None:
    """Ingest only the lines not yet stored, so reruns and restarts are idempotent.

    Accepted rows use their line ids as raw ids, offset if needed to exceed all existing raw ids.
    """
    landed = warehouse.landed_rows(feed)
    quarantine = warehouse.quarantine(feed)
    new_lines = _find_new_lines(lines.where(~feed.is_header()), landed, quarantine)
    first_line_id = column_min(new_lines, "line_id")
    if first_line_id is None:
        return
    # Only ids have been read so far. This filter lets the next scan skip the text of earlier lines.
    new_lines = new_lines.where(F.col("line_id") >= first_line_id)

    max_raw_id = _get_max_raw_id(feed, warehouse)
    first_raw_id = (
        first_line_id if max_raw_id is None else max(first_line_id, max_raw_id + 1)
    )
    raw_id = F.col("line_id") + (first_raw_id - first_line_id)
    text_if_rejected = F.when(~is_accepted(), F.col("line"))
    with cached(
        validate_lines(new_lines, feed).withColumn("line", text_if_rejected)
    ) as validated:
        landed.append(validated.where(is_accepted()).withColumn(feed.raw_id, raw_id))
        quarantine.append(validated.where(~is_accepted()))


def _find_new_lines(lines: DataFrame, landed: Table, quarantine: Table) -> DataFrame:
    """Return the lines in neither table. Stored ids below the minimum incoming id aren't scanned."""
    is_first_load = not (landed.version() or quarantine.version())
    if is_first_load or (min_incoming_id := column_min(lines, "line_id")) is None:
        return lines
    existing_ids = (
        landed.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    return lines.join(
        existing_ids.where(F.col("line_id") >= min_incoming_id), "line_id", "left_anti"
    )


def _get_max_raw_id(feed: Feed, warehouse: Warehouse) -> int | None:
    """Return the feed's maximum raw id. Ids increase monotonically, so older loads are skipped."""
    for load in warehouse.landed_rows(feed).newest_loads_first():
        if (max_id := column_max(load, feed.raw_id)) is not None:
            return max_id
    high_water_mark = warehouse.retained_rows(feed).progress(feed.raw_id)
    return (
        column_max(warehouse.raw_rows(feed), feed.raw_id)
        if high_water_mark is None
        else high_water_mark
    )


def read_landing_outcomes(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Return one row per landed line, with its fields if accepted or its `reject_reason` if not."""
    rejected = (
        warehouse.quarantine(feed).read().withColumnRenamed("arrived_at", "ingested_at")
    )
    all_lines = (
        warehouse.landed_rows(feed)
        .read()
        .unionByName(rejected, allowMissingColumns=True)
    )
    return all_lines.select(
        "line_id", *feed.fields, "ingested_at", "source_file", "reject_reason"
    )
