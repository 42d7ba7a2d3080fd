"""Streaming occupancy aggregates.

A correction must retract an earlier row's contribution, which streaming aggregations and joins
cannot do. Instead, each stream merges its micro-batches into its own packed calendar table, a
fraction of the silver table's size, and recomputes the affected snapshots from that table and the
existing silver rows. The first batch computes all snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.jobs.clean import merge_silver_listings
from quarterhouse.plans import gold, silver, tables
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.reports import occupancy
from quarterhouse.session import run_in_parallel
from quarterhouse.sources.table import Table
from quarterhouse.streaming.batches import (
    start_foreach_batch,
    start_paired_foreach_batch,
)
from quarterhouse.streaming.tables import get_deduplicated_listings

COUNTED_COLUMNS = ("available",)


def start_occupancy_by_city(
    bronze_calendar: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains occupancy per city and quarter."""
    spec = tables.LIVE_OCCUPANCY_BY_CITY
    table = warehouse.table(spec)
    state = warehouse.stream_tables(spec.name)

    def recompute_occupancy(batch_df: DataFrame) -> None:
        snapshot_filter = _build_recount_filter(table, _merge_days(state, batch_df))
        table.replace_where(
            snapshot_filter,
            occupancy.by_city(
                _get_deduplicated_days(warehouse, state, snapshot_filter)
            ),
        )

    calendar_df = silver.prune_calendar_columns(bronze_calendar, COUNTED_COLUMNS)
    return start_foreach_batch(
        calendar_df, warehouse, spec.name, recompute_occupancy, interval
    )


def start_occupancy_by_neighbourhood(
    bronze_listings: DataFrame,
    bronze_calendar: DataFrame,
    neighbourhoods: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the occupancy of every neighbourhood of a static dimension.

    The two streams advance under one checkpoint. Days and listings each wait in a working table
    for as long as the other side takes.
    """
    spec = tables.LIVE_OCCUPANCY_BY_NEIGHBOURHOOD
    table = warehouse.table(spec)
    state = warehouse.stream_tables(spec.name)

    def recompute_occupancy(
        listings_batch_df: DataFrame, calendar_batch_df: DataFrame
    ) -> None:
        calendar_snapshots, listing_snapshots = run_in_parallel(
            warehouse.spark,
            lambda: _merge_days(state, calendar_batch_df),
            lambda: merge_silver_listings(
                state, listings_batch_df, tables.SLIM_LISTINGS
            ),
        )
        snapshot_filter = _build_recount_filter(
            table, calendar_snapshots | listing_snapshots
        )
        calendar_df = _get_deduplicated_days(warehouse, state, snapshot_filter)
        listings_df = get_deduplicated_listings(warehouse, state, snapshot_filter)
        keyed_listings_df = gold.with_neighbourhood_key(listings_df, neighbourhoods)
        table.replace_where(
            snapshot_filter,
            occupancy.by_neighbourhood(calendar_df, keyed_listings_df, neighbourhoods),
        )

    pruned_streams = silver.prune_listing_columns(
        bronze_listings
    ), silver.prune_calendar_columns(bronze_calendar, COUNTED_COLUMNS)
    return start_paired_foreach_batch(
        *pruned_streams, warehouse, spec.name, recompute_occupancy, interval
    )


def _build_recount_filter(
    target_table: Table, affected_snapshots: SnapshotSet
) -> Column:
    return affected_snapshots.rows if target_table.exists() else lit(True)


def _get_deduplicated_days(
    warehouse: Warehouse, state: Warehouse, snapshot_filter: Column
) -> DataFrame:
    streamed_df = state.read(tables.PACKED_CALENDAR).where(snapshot_filter)
    silver_df = warehouse.read_if_stored(tables.SILVER_CALENDAR)
    return (
        streamed_df
        if silver_df is None
        else silver.merge_calendar_blocks(
            silver_df.where(snapshot_filter), streamed_df, COUNTED_COLUMNS
        )
    )


def _merge_days(state: Warehouse, bronze_df: DataFrame) -> SnapshotSet:
    table = state.table(tables.PACKED_CALENDAR)
    affected_snapshots = SnapshotSet.of(silver.select_lineage(bronze_df))
    existing_df = (
        table.read().where(affected_snapshots.rows) if table.exists() else None
    )
    merged_df = silver.calendar_blocks(
        bronze_df, COUNTED_COLUMNS, settled=existing_df, clustered=True
    )
    table.replace_partitions(merged_df, arranged=True)
    return affected_snapshots
