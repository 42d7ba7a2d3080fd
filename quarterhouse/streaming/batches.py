"""Helpers for reading incoming files as a stream and processing micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.operators.unions import union_allow_missing
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import cached
from quarterhouse.sources.landing import Dataset

# By default, Spark skips files over a week older than the newest it has seen, which would drop
# late-arriving files copied in with their original modification time.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

BATCH_BYTES = 16 << 30


def read_bronze_stream(
    spark: SparkSession,
    source_dir: str,
    dataset: Dataset,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream bronze rows of `dataset` from Parquet files anywhere under `source_dir`.

    A backlog is processed in micro-batches of about `batch_bytes`.
    """
    columns = dataset.columns + dataset.lineage_columns
    reader = spark.readStream.schema(", ".join(f"`{name}` string" for name in columns))
    return reader.options(
        **FILE_STREAM_OPTIONS, maxBytesPerTrigger=batch_bytes
    ).parquet(source_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch.

    With a trigger `interval` such as "10 minutes" the query keeps running. Without one it processes
    the data that arrived since its last run, then stops. Spark does not prune columns for
    `process_batch` and rereads the batch on every action, so select the required columns first.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def start_paired_foreach_batch(
    listings: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Run two streams under one checkpoint, calling `process_batch` with a micro-batch of each."""
    is_listing = col("is_listing")
    combined_df = union_allow_missing(
        [listings.withColumn("is_listing", lit(True)), calendar]
    )

    def split_and_process(batch_df: DataFrame) -> None:
        # Cache the small listings subset, since each use of the batch also scans all calendar rows.
        with cached(batch_df.where(is_listing)) as listings_batch_df:
            process_batch(listings_batch_df, batch_df.where(is_listing.isNull()))

    return start_foreach_batch(
        combined_df, warehouse, name, split_and_process, interval
    )
