"""Incrementally ingest landed files into bronze as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.jobs.ingest import add_files, mark_loaded, find_pending_files
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.sources.files import BINARY_FILE_SCHEMA
from quarterhouse.sources.folder import Folder
from quarterhouse.sources.landing import (
    CALENDAR,
    LISTINGS,
    Delivery,
    stat_expected_files,
)
from quarterhouse.streaming.batches import FILE_STREAM_OPTIONS, start_foreach_batch


def start_bronze(
    landing_dir: str,
    manifest: DataFrame | Callable[[], DataFrame],
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each listings and calendar file in the manifest into bronze once, ignoring others.

    A CSV stream would apply one schema to every file, so this stream only detects file arrivals.
    At startup and in each micro-batch, the manifest is compared with the loaded files, and pending
    files are read using their own headers. A file may therefore land before its manifest row; pass
    a callable to reload the manifest each time. Move files into place atomically.
    """
    state = warehouse.stream_tables("bronze")
    is_ready = col("dataset").isin(LISTINGS.name, CALENDAR.name) & (
        col("size_bytes") > 0
    )

    def ingest_pending_files(_batch_df: DataFrame | None = None) -> None:
        expected_df = stat_expected_files(
            manifest() if callable(manifest) else manifest, landing_dir
        )
        pending_df = find_pending_files(
            state, find_pending_files(warehouse, expected_df.where(is_ready))
        )
        pending_files = Delivery(pending_df, landing_dir)
        if not pending_df.isEmpty():
            add_files(warehouse, pending_files)
            mark_loaded(state, pending_files)

    # On the first run every file is new. On restart, the manifest may have grown with no new files
    # to trigger a micro-batch.
    if Folder(warehouse.spark, warehouse.stream_checkpoint("bronze")).exists():
        ingest_pending_files()
    reader = warehouse.spark.readStream.options(**FILE_STREAM_OPTIONS)
    new_files_df = reader.load(landing_dir, "binaryFile", BINARY_FILE_SCHEMA).select(
        "path"
    )
    return start_foreach_batch(
        new_files_df, warehouse, "bronze", ingest_pending_files, interval
    )
