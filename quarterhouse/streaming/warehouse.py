"""Streaming updates to a batch-loaded warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.jobs.star import take_in
from quarterhouse.plans import silver
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.streaming.batches import start_paired_foreach_batch


def start_warehouse(
    bronze_listings: DataFrame,
    bronze_calendar: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates silver, the star schema and both history tables.

    The stored tables are the only state. After each micro-batch they match a full rebuild from the
    batch-loaded and streamed rows combined.
    """
    pruned_dfs = silver.prune_listing_columns(
        bronze_listings
    ), silver.prune_calendar_columns(bronze_calendar)
    process_batch = partial(take_in, warehouse)
    return start_paired_foreach_batch(
        *pruned_dfs, warehouse, "warehouse", process_batch, interval
    )
