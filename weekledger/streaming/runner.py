"""Run micro-batch handlers on streams, and replay stored tables as streams for backfills."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from weekledger.sources.scratch import create_scratch_folder, scratch_scope
from weekledger.sources.table import listing_once

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream new Parquet files from `folder` in micro-batches of about `batch_bytes`."""
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A stream and the `handle(batch_df, label)` callback that processes each micro-batch.

    On restart, Spark replays the uncommitted batch with the same rows and the same label. A
    handler that passes this label to its loads therefore applies each batch exactly once.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, str], None]
    checkpoint_dir: str
    output_mode: str = "append"

    def start(self, every: str) -> StreamingQuery:
        """Start the query in the background with a trigger interval such as "1 minute"."""
        return self._writer().trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Process all available data, blocking until the query terminates."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.option(
            "checkpointLocation", self.checkpoint_dir
        )
        return writer.outputMode(self.output_mode).foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark), listing_once():
            self.handle(batch_df, f"{query_id}-{batch_id}")


def backfill_stream(
    tables_by_id_column: Mapping[str, DataFrame],
    job_factory: Callable[..., StreamJob],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job from stored tables, replaying each in order of its id column.

    `job_factory` receives one stream per table. The backfill resumes from its own checkpoint for
    each batch and does not touch the live job's checkpoint.
    """
    spark = next(iter(tables_by_id_column.values())).sparkSession
    table_splits = [
        _split_by_id_range(df, id_column, batches)
        for id_column, df in tables_by_id_column.items()
    ]
    with scratch_scope(spark):
        splits_by_folder = {
            create_scratch_folder(spark): splits for splits in table_splits
        }
        streams = [
            read_parquet_stream(spark, folder, splits[0].schema)
            for folder, splits in splits_by_folder.items()
        ]
        job = replace(
            job_factory(*streams), checkpoint_dir=create_scratch_folder(spark)
        )
        for batch_index in range(batches):
            for folder, splits in splits_by_folder.items():
                splits[batch_index].write.mode("append").parquet(folder)
            job.catch_up()


def _split_by_id_range(
    df: DataFrame, id_column: str, num_splits: int
) -> list[DataFrame]:
    """Split `df` into `num_splits` ascending id ranges with roughly equal row counts."""
    probabilities = [index / num_splits for index in range(num_splits)]
    _, *boundaries = (
        df.approxQuantile(id_column, probabilities, 0.01) or [0] * num_splits
    )
    splits, remaining_df = [], df
    for boundary in map(int, boundaries):
        splits.append(remaining_df.where(F.col(id_column) <= boundary))
        remaining_df = remaining_df.where(F.col(id_column) > boundary)
    return [*splits, remaining_df]
