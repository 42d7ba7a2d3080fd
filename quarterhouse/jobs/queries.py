"""Job entry points that run against a directory of bronze data.

Each job writes its tables to `warehouse_dir`, or to a temporary warehouse if none is given, and
returns the stored data or a report on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs import clean, histories, latest_state, maintenance, serving, star
from quarterhouse.operators.day_blocks import unpack_sorted
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans import gold, silver, tables
from quarterhouse.plans.buckets import bucket_facts
from quarterhouse.plans.history import HOST_DIMENSION, LISTING_DIMENSION
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.tables import TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.reports.queries import occupancy_rate_by_neighbourhood
from quarterhouse.session import (
    SORTED_WRITE_SETTINGS,
    map_in_parallel,
    materialize,
    run_in_parallel,
    with_settings,
)


def silver_listings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed, normalized listings table, with one row per listing and snapshot."""
    bronze_df = Layers(spark, data_dir).bronze_listings
    return clean.build_silver_listings(Warehouse(spark, warehouse_dir), bronze_df)


def silver_calendar(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed, flagged calendar table, with one row per listing, day and snapshot."""
    bronze_df = Layers(spark, data_dir).bronze_calendar
    return clean.build_silver_calendar(Warehouse(spark, warehouse_dir), bronze_df)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the date dimension, with a key and attributes for each day in the calendar's range."""
    return Warehouse(spark, warehouse_dir).store(
        tables.DIM_DATE, Layers(spark, data_dir).dim_date
    )


def dim_neighbourhood(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Every neighbourhood with its district and a stable surrogate key."""
    dim_df = Layers(spark, data_dir).dim_neighbourhood
    return Warehouse(spark, warehouse_dir).store(tables.DIM_NEIGHBOURHOOD, dim_df)


def fact_listing_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """The listing fact, returned with the name behind each neighbourhood key."""
    layers = Layers(spark, data_dir)
    fact_df = _store_listing_fact(Warehouse(spark, warehouse_dir), layers)
    return gold.with_neighbourhood_name(fact_df, layers.dim_neighbourhood)


def fact_calendar_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table of availability and stay limits per listing, day and snapshot."""
    calendar_df = clean.build_clustered_calendar(
        Layers(spark, data_dir).bronze_calendar
    )
    return _store_calendar_fact(Warehouse(spark, warehouse_dir), calendar_df)


def dim_listing_current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of each listing's latest attributes, including delisted listings."""
    dim_df = Layers(spark, data_dir).dim_listing_current
    return Warehouse(spark, warehouse_dir).store(tables.DIM_LISTING_CURRENT, dim_df)


def dim_host_current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of each host's latest attributes per city."""
    dim_df = Layers(spark, data_dir).dim_host_current
    return Warehouse(spark, warehouse_dir).store(tables.DIM_HOST_CURRENT, dim_df)


def dim_host(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the history of each host's superhost status and listing count."""
    listings_df = Layers(spark, data_dir).host_listings
    return histories.rebuild_history(
        Warehouse(spark, warehouse_dir), histories.HOST_HISTORY, listings_df
    )


def dim_listing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """The history of each listing's place, room type and size, with neighbourhood names."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history_df = histories.rebuild_history(
        warehouse,
        histories.LISTING_HISTORY,
        layers.listings(*LISTING_DIMENSION.tracked),
    )
    return gold.with_neighbourhood_name(history_df, layers.dim_neighbourhood)


def gold_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build silver and the star schema, and return each gold table's row count per city."""
    warehouse = Warehouse(spark, warehouse_dir)
    _store_star(warehouse, Layers(spark, data_dir))
    return star.count_star_rows(warehouse)


def history_incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the listing fact into both history tables quarter by quarter, and log each merge."""
    tracked_df = Layers(spark, data_dir).listings(
        "host_id", *HOST_DIMENSION.tracked, *LISTING_DIMENSION.tracked
    )
    fact_df = materialize(tracked_df, partition_by="quarter_label")
    return histories.merge_new_quarters(Warehouse(spark, warehouse_dir), fact_df)


def calendar_latest_state_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the calendar, a quarter at a time, into the latest state of each listing and night."""
    warehouse = Warehouse(spark, warehouse_dir)
    calendar_df = Layers(spark, data_dir).calendar("date", *latest_state.STATE_COLUMNS)
    latest_state.merge_latest_state(warehouse, calendar_df)
    return latest_state.read_latest_state(warehouse)


def gold_compact_and_cluster(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and compact the three large gold tables, and validate the result per partition."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def store_listing_tables() -> None:
        histories.rebuild_history(
            warehouse, histories.LISTING_HISTORY, _store_listing_fact(warehouse, layers)
        )

    def store_calendar_fact() -> None:
        bronze_df = with_settings(layers.bronze_calendar, SORTED_WRITE_SETTINGS)
        _, is_skewed = silver.estimate_calendar_skew(bronze_df)
        blocks_df = silver.calendar_blocks(bronze_df, crowded=is_skewed)
        unsorted_df = warehouse.table(tables.FACT_CALENDAR_AVAILABILITY).arrange(
            blocks_df
        )
        sorted_df = unsorted_df.sortWithinPartitions(*tables.SNAPSHOT_KEY)
        _store_calendar_fact(warehouse, unpack_sorted(sorted_df, "date"))

    def compact_and_validate(spec: TableSpec) -> DataFrame:
        before_df = warehouse.read(spec)
        maintenance.compact(warehouse, spec)
        return maintenance.build_compaction_report(
            spec, before_df, warehouse.read(spec)
        )

    run_in_parallel(spark, store_listing_tables, store_calendar_fact)
    return union_strict(
        map_in_parallel(spark, compact_and_validate, tables.CLUSTERED_SPECS)
    )


def serving_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the gold and history tables, register the twelve SQL views, and describe each view."""
    warehouse = Warehouse(spark, warehouse_dir)
    _store_star(warehouse, Layers(spark, data_dir))
    histories.load_histories(warehouse)
    return serving.describe_views(spark, serving.register_views(warehouse))


def gold_file_layout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and compact the three large gold tables; return Parquet footer stats per partition."""
    warehouse = Warehouse(spark, warehouse_dir)
    _store_star(warehouse, Layers(spark, data_dir))
    histories.load_histories(warehouse)
    maintenance.compact_gold(warehouse)
    layouts_df = union_strict(
        maintenance.describe_file_layout(warehouse, spec)
        for spec in tables.CLUSTERED_SPECS
    )
    return layouts_df.drop("files")


def bucketed_neighbourhood_occupancy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the star, bucket both facts, and join them unshuffled into neighbourhood occupancy."""
    warehouse = Warehouse(spark, warehouse_dir)
    _store_star(warehouse, Layers(spark, data_dir))
    bucket_facts(warehouse)
    return occupancy_rate_by_neighbourhood(spark, warehouse.path)


def _store_star(warehouse: Warehouse, layers: Layers) -> None:
    clean.build_silver(warehouse, layers.bronze_listings, layers.bronze_calendar)
    star.build_star(warehouse, layers.bronze_neighbourhoods)


def _store_listing_fact(warehouse: Warehouse, layers: Layers) -> DataFrame:
    return warehouse.store(tables.FACT_LISTING_SNAPSHOT, layers.fact_listing_snapshot)


def _store_calendar_fact(warehouse: Warehouse, calendar_df: DataFrame) -> DataFrame:
    fact_df = gold.fact_calendar_availability(calendar_df)
    return warehouse.store(tables.FACT_CALENDAR_AVAILABILITY, fact_df, arranged=True)
