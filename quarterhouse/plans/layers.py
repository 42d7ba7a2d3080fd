"""DataFrame access to every table in the model, from a warehouse or from bronze extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.plans import gold, history, silver, tables
from quarterhouse.plans.buckets import bucketed_facts
from quarterhouse.plans.tables import TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import estimate_num_partitions


def _stored_or_derived(spec: TableSpec) -> Callable[[Callable], cached_property]:
    """Turn a method that derives a table into a cached property that prefers the stored table."""

    def decorator(derive: Callable[[Layers], DataFrame]) -> cached_property:
        @wraps(derive)
        def read_or_derive(layers: Layers) -> DataFrame:
            stored_df = layers.warehouse.read_if_stored(spec)
            return derive(layers) if stored_df is None else stored_df

        return cached_property(read_or_derive)

    return decorator


class Layers:
    """Read-only access to the tables under `data_dir`.

    The directory is either a warehouse or contains the bronze extracts `raw_listings.parquet`,
    `raw_calendar.parquet` and `raw_neighbourhoods.parquet`. Stored tables are read directly and the
    rest are derived from their upstream layer, so every report runs on both.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.warehouse = Warehouse(spark, data_dir)

    def listings(self, *columns: str) -> DataFrame:
        """Return one row per listing and snapshot, with `columns` from the listing fact or silver.

        On extracts this is much cheaper than a full table, since fewer columns are deduplicated.
        """
        df = self._stored_with(
            columns, tables.FACT_LISTING_SNAPSHOT, tables.SILVER_LISTINGS
        )
        if df is None and "neighbourhood_key" in columns:
            with_neighbourhood = self.listings(
                *({*columns, "neighbourhood"} - {"neighbourhood_key"})
            )
            df = gold.with_neighbourhood_key(with_neighbourhood, self.dim_neighbourhood)
        elif df is None:
            df = silver.dedupe_listings(self.parsed_listings, columns)
        return df.select(*tables.LISTING_SNAPSHOT_KEY, *columns)

    def calendar(self, *columns: str) -> DataFrame:
        """Return the calendar, unique by listing, day and snapshot, with at least silver `columns`.

        Stored tables have one row per day. Extracts are returned packed (see `day_blocks`), in
        partitions small enough to fit in a task's memory even when unpacked.
        """
        df = self._stored_with(
            columns, tables.FACT_CALENDAR_AVAILABILITY, tables.SILVER_CALENDAR
        )
        if df is not None:
            return df
        if set(columns) <= set(tables.SILVER_CALENDAR.key):
            return silver.calendar_keys(self.bronze_calendar)
        bronze = self.bronze_calendar
        return silver.calendar_blocks(
            bronze, columns, tasks=estimate_num_partitions(bronze)
        )

    def days_and_listings(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the availability `calendar` and the `listings` with `columns`, to join by listing.

        Uses the bucketed facts when they are up to date, in which case the join needs no shuffle.
        """
        if bucketed := bucketed_facts(self.warehouse):
            calendar, listings = bucketed
            return calendar, listings.select(*tables.LISTING_SNAPSHOT_KEY, *columns)
        return self.calendar("available"), self.listings(*columns)

    @_stored_or_derived(tables.BRONZE_LISTINGS)
    def bronze_listings(self) -> DataFrame:
        return self._extract("raw_listings")

    @_stored_or_derived(tables.BRONZE_CALENDAR)
    def bronze_calendar(self) -> DataFrame:
        return self._extract("raw_calendar")

    @_stored_or_derived(tables.BRONZE_NEIGHBOURHOODS)
    def bronze_neighbourhoods(self) -> DataFrame:
        return self._extract("raw_neighbourhoods")

    @cached_property
    def parsed_listings(self) -> DataFrame:
        """Bronze listing rows, typed but not deduplicated."""
        return silver.parse_listings(self.bronze_listings)

    @cached_property
    def parsed_calendar(self) -> DataFrame:
        """Bronze calendar rows, typed and flagged for validity but not deduplicated."""
        return silver.parse_calendar(self.bronze_calendar)

    @_stored_or_derived(tables.SILVER_LISTINGS)
    def silver_listings(self) -> DataFrame:
        return silver.dedupe_listings(self.parsed_listings)

    @_stored_or_derived(tables.SILVER_CALENDAR)
    def silver_calendar(self) -> DataFrame:
        return silver.clean_calendar(self.bronze_calendar)

    @_stored_or_derived(tables.SILVER_LISTINGS)
    def typed_listings(self) -> DataFrame:
        """The cheapest source of typed listings, for plans that are unaffected by duplicates."""
        return self.parsed_listings

    @_stored_or_derived(tables.SILVER_CALENDAR)
    def typed_calendar(self) -> DataFrame:
        """The cheapest source of typed calendar rows, for plans unaffected by duplicates."""
        return self.parsed_calendar

    @cached_property
    def host_listings(self) -> DataFrame:
        """Host attributes per listing and snapshot."""
        return self.listings("host_id", *history.HOST_DIMENSION.tracked)

    @cached_property
    def latest_listings(self) -> DataFrame:
        return gold.latest_listings(self.typed_listings)

    @_stored_or_derived(tables.DIM_DATE)
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.typed_calendar)

    @_stored_or_derived(tables.DIM_NEIGHBOURHOOD)
    def dim_neighbourhood(self) -> DataFrame:
        return gold.dim_neighbourhood(self.bronze_neighbourhoods)

    @_stored_or_derived(tables.FACT_LISTING_SNAPSHOT)
    def fact_listing_snapshot(self) -> DataFrame:
        return gold.fact_listing_snapshot(self.silver_listings, self.dim_neighbourhood)

    @_stored_or_derived(tables.FACT_CALENDAR_AVAILABILITY)
    def fact_calendar_availability(self) -> DataFrame:
        return gold.fact_calendar_availability(self.silver_calendar)

    @_stored_or_derived(tables.DIM_LISTING_CURRENT)
    def dim_listing_current(self) -> DataFrame:
        return gold.dim_listing_current(self.typed_listings)

    @_stored_or_derived(tables.DIM_HOST_CURRENT)
    def dim_host_current(self) -> DataFrame:
        return gold.dim_host_current(self.typed_listings)

    @_stored_or_derived(tables.DIM_HOST)
    def dim_host(self) -> DataFrame:
        return history.dim_host(self.host_listings)

    @_stored_or_derived(tables.DIM_LISTING)
    def dim_listing(self) -> DataFrame:
        return history.dim_listing(self.listings(*history.LISTING_DIMENSION.tracked))

    def _stored_with(
        self, columns: Sequence[str], *specs: TableSpec
    ) -> DataFrame | None:
        """Read the first stored table in `specs` that has all `columns`, or return None."""
        matching_specs = (spec for spec in specs if set(columns) <= spec.columns.keys())
        stored_dfs = (
            df
            for df in map(self.warehouse.read_if_stored, matching_specs)
            if df is not None
        )
        return next(stored_dfs, None)

    def _extract(self, name: str) -> DataFrame:
        return self.warehouse.spark.read.parquet(
            f"{self.warehouse.path}/{name}.parquet"
        )
