"""Registry of named streams that consume bronze Parquet files from an incoming directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from quarterhouse.plans import tables
from quarterhouse.plans.tables import TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.sources.landing import CALENDAR, LISTINGS, Dataset
from quarterhouse.streaming import monitoring, occupancy
from quarterhouse.streaming.batches import BATCH_BYTES, read_bronze_stream
from quarterhouse.streaming.tables import (
    start_dim_host,
    start_listing_current,
    start_silver_calendar,
    start_silver_listings,
)
from quarterhouse.streaming.warehouse import start_warehouse


class StreamSpec(NamedTuple):
    """A stream definition: its target table, source datasets and static table dependencies."""

    starter: Callable[..., StreamingQuery]
    maintains: TableSpec
    follows: tuple[Dataset, ...]
    needs: tuple[TableSpec, ...] = ()

    def start(
        self,
        incoming_dir: str,
        warehouse: Warehouse,
        interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the stream, reading each dataset from its subdirectory of `incoming_dir`."""
        streams = [
            read_bronze_stream(
                warehouse.spark, f"{incoming_dir}/{dataset.name}", dataset, batch_bytes
            )
            for dataset in self.follows
        ]
        return self.starter(
            *streams, *map(warehouse.read, self.needs), warehouse, interval
        )


STREAM_SPECS = {
    spec.maintains.name: spec
    for spec in (
        StreamSpec(start_silver_listings, tables.SILVER_LISTINGS, (LISTINGS,)),
        StreamSpec(start_silver_calendar, tables.SILVER_CALENDAR, (CALENDAR,)),
        StreamSpec(start_listing_current, tables.DIM_LISTING_CURRENT, (LISTINGS,)),
        StreamSpec(start_dim_host, tables.DIM_HOST, (LISTINGS,)),
        StreamSpec(
            monitoring.start_ingest_quality, tables.LIVE_INGEST_QUALITY, (CALENDAR,)
        ),
        StreamSpec(
            occupancy.start_occupancy_by_city,
            tables.LIVE_OCCUPANCY_BY_CITY,
            (CALENDAR,),
        ),
        StreamSpec(
            occupancy.start_occupancy_by_neighbourhood,
            tables.LIVE_OCCUPANCY_BY_NEIGHBOURHOOD,
            (LISTINGS, CALENDAR),
            needs=(tables.DIM_NEIGHBOURHOOD,),
        ),
    )
}

# Also writes the target tables of the first four streams, so it must not run alongside them.
WAREHOUSE_STREAM_SPEC = StreamSpec(
    start_warehouse, tables.FACT_LISTING_SNAPSHOT, (LISTINGS, CALENDAR)
)
