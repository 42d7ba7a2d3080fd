"""Streaming queries from bronze to the silver tables, current listings and host history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.jobs import histories
from quarterhouse.jobs.clean import merge_silver_calendar, merge_silver_listings
from quarterhouse.operators.slices import partition_filter_from_rows
from quarterhouse.operators.survivors import upsert, semi_join_on_key
from quarterhouse.operators.unions import union_allow_missing
from quarterhouse.plans import gold, silver
from quarterhouse.plans.tables import (
    DIM_LISTING_CURRENT,
    LIVE_LISTING_CHANGES,
    SILVER_LISTINGS,
    SLIM_LISTINGS,
)
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import cached
from quarterhouse.streaming.batches import start_foreach_batch


def start_silver_listings(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch into silver listings."""

    def merge_batch(batch_df: DataFrame) -> None:
        merge_silver_listings(warehouse, batch_df)

    pruned_df = silver.prune_listing_columns(bronze)
    return start_foreach_batch(
        pruned_df, warehouse, "silver_listings", merge_batch, interval
    )


def start_silver_calendar(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the silver calendar.

    The stored table serves as the state. Any listing-day can receive a late correction, so a state
    store would have to retain a second copy of the largest table indefinitely.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        merge_silver_calendar(warehouse, batch_df)

    pruned_df = silver.prune_calendar_columns(bronze)
    return start_foreach_batch(
        pruned_df, warehouse, "silver_calendar", merge_batch, interval
    )


def start_listing_current(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks the latest record for each listing in the state store.

    Each micro-batch is deduplicated against the stored records for the same listings. The result
    is written to the changes table and upserted into the dimension.
    """
    key = DIM_LISTING_CURRENT.key
    stream_df = gold.latest_listings(silver.parse_listings(bronze))

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as updates_df:
            city_filter = partition_filter_from_rows(updates_df, ["city"])
            dim_df = warehouse.read_or_empty(DIM_LISTING_CURRENT).where(city_filter)
            silver_df = warehouse.read_or_empty(SILVER_LISTINGS).where(city_filter)
            stored_df = semi_join_on_key(
                union_allow_missing([silver_df, dim_df]), updates_df, key
            )
            latest_df = gold.dim_listing_current(
                updates_df.unionByName(stored_df.drop("is_current"))
            )
            changes_df = warehouse.store(LIVE_LISTING_CHANGES, latest_df)
        warehouse.table(DIM_LISTING_CURRENT).replace_partitions(
            upsert(dim_df, changes_df, key)
        )

    return start_foreach_batch(
        stream_df, warehouse, "listing_current", upsert_batch, interval
    )


def start_dim_host(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that backfills host history for the cities in each micro-batch.

    A correction can remove a listing from a host, invalidating a snapshot that a host version was
    derived from. The remaining snapshots can only be determined from the deduplicated listings, so
    the stream stores those. It fails rather than overwrite a history built without storing silver.
    """
    state = warehouse.stream_tables("dim_host")

    def backfill_batch(batch_df: DataFrame) -> None:
        affected = merge_silver_listings(state, batch_df, SLIM_LISTINGS)
        listings_df = get_deduplicated_listings(warehouse, state, affected.city_rows)
        histories.backfill(warehouse, histories.HOST_HISTORY, listings_df, affected)

    return start_foreach_batch(
        silver.prune_listing_columns(bronze),
        warehouse,
        "dim_host",
        backfill_batch,
        interval,
    )


def get_deduplicated_listings(
    warehouse: Warehouse, state: Warehouse, predicate: Column
) -> DataFrame:
    """Return slim listings matching `predicate`, deduplicated across stream state and silver."""
    state_df = state.read(SLIM_LISTINGS).where(predicate)
    silver_df = warehouse.read_if_stored(SILVER_LISTINGS)
    if silver_df is None:
        return state_df
    return silver.dedupe_listings(
        state_df.unionByName(SLIM_LISTINGS.conform(silver_df.where(predicate)))
    )
