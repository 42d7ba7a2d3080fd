"""Incremental load of new and republished files into every layer of an existing warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterhouse.functions.flags import holds
from quarterhouse.jobs import histories, ingest, load
from quarterhouse.jobs.clean import rebuild_silver_snapshots
from quarterhouse.jobs.maintenance import compact, compact_merged_versions
from quarterhouse.jobs.serving import register_views
from quarterhouse.jobs.star import sync_star_from_silver
from quarterhouse.jobs.task_log import QualityMetric, TaskLog
from quarterhouse.operators.slices import partition_filter
from quarterhouse.plans import gold, tables
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import cached, run_in_parallel
from quarterhouse.sources.landing import (
    CALENDAR,
    LISTINGS,
    NEIGHBOURHOODS,
    Delivery,
    stat_expected_files,
)

log = logging.getLogger(__name__)


class IncompleteLoadError(RuntimeError):
    """Raised when an update is attempted before the warehouse's last full load has finished."""


def update_warehouse(
    landing_dir: str,
    manifest: DataFrame,
    warehouse_dir: str,
    wave_files: int | None = None,
) -> Warehouse:
    """Load the manifest's new and republished files, and register the views.

    A file counts as republished if its size or modification time has changed. The result matches
    a full load, but calendars of unaffected snapshots are not rewritten, and previously loaded
    files need not remain in the landing directory. Retired quarters are ignored. Files are marked
    as loaded last and every earlier step is idempotent, so a rerun completes an interrupted
    update. Quality metrics for the new files are recorded as in a full load.
    """
    warehouse = Warehouse(manifest.sparkSession, warehouse_dir)
    if not load.is_loaded(warehouse):
        raise IncompleteLoadError(
            f"Run or finish the full load of {warehouse.path} first"
        )

    retained_df = manifest.where(
        ~holds(col("quarter_label") < warehouse.oldest_quarter())
    )
    with cached(
        ingest.find_pending_files(
            warehouse, stat_expected_files(retained_df, landing_dir)
        )
    ) as pending_df:
        batch = Delivery(pending_df, landing_dir, wave_files)
        started_at = ingest.utc_now()
        if file_count := pending_df.count():
            log.info("Loading %d files", file_count)
            loaded_files = warehouse.table(tables.LOADED_FILES)
            update_id = f"update-{loaded_files.version()}-{batch.fingerprint}"
            TaskLog(warehouse).record_update(
                update_id, _apply_delivery(warehouse, batch)
            )
            if (
                not batch.of(CALENDAR)
                .files.join(loaded_files.read(), "file_path", "semi")
                .isEmpty()
            ):
                _trim_date_dimension(warehouse)
            ingest.audit_files(warehouse, batch, started_at, update_id)
            ingest.mark_loaded(warehouse, batch)
    register_views(warehouse)
    return warehouse


def get_update_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the quality metrics recorded by updates, each with its `run` number."""
    metrics_df = TaskLog(warehouse).figures()
    return metrics_df.where(col("load_id").startswith("update-")).drop("load_id")


def _apply_delivery(warehouse: Warehouse, batch: Delivery) -> list[QualityMetric]:
    ingest.add_files(warehouse, batch)
    listing_snapshots, calendar_snapshots = SnapshotSet(
        batch.places(LISTINGS)
    ), SnapshotSet(batch.places(CALENDAR))
    silver_metrics = rebuild_silver_snapshots(
        warehouse, listing_snapshots, calendar_snapshots
    )

    # A city's lookup table determines the neighbourhood keys of all its snapshots, including old ones.
    if cities := batch.places(NEIGHBOURHOODS):
        lookup_df = warehouse.read(tables.BRONZE_NEIGHBOURHOODS)
        warehouse.store(tables.DIM_NEIGHBOURHOOD, gold.dim_neighbourhood(lookup_df))
        city_filter = partition_filter(["city"], cities)
        listing_snapshots |= SnapshotSet.of(
            warehouse.read(tables.SILVER_LISTINGS).where(city_filter)
        )
    sync_star_from_silver(warehouse, listing_snapshots, calendar_snapshots)
    histories.sync_histories_from_fact(warehouse, listing_snapshots)
    history_metrics, *_ = run_in_parallel(
        warehouse.spark,
        lambda: histories.compute_merge_metrics(warehouse, listing_snapshots),
        lambda: compact(
            warehouse,
            tables.FACT_CALENDAR_AVAILABILITY,
            partitions=calendar_snapshots.rows,
        ),
        lambda: compact(
            warehouse,
            tables.FACT_LISTING_SNAPSHOT,
            partitions=listing_snapshots.city_rows,
        ),
        lambda: compact_merged_versions(warehouse, tables.DIM_LISTING),
    )
    return silver_metrics + history_metrics


def _trim_date_dimension(warehouse: Warehouse) -> None:
    """Drop leading and trailing dates that were covered only by a superseded calendar file."""
    warehouse.store(
        tables.DIM_DATE, gold.dim_date(warehouse.read(tables.SILVER_CALENDAR))
    )
