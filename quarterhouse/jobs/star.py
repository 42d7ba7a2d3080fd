"""Build the star schema from the silver tables, in full or incrementally by snapshot."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from quarterhouse.jobs.clean import (
    merge_silver,
    merge_silver_calendar,
    merge_silver_listings,
    find_unsorted_calendars,
)
from quarterhouse.jobs.histories import sync_histories_from_fact
from quarterhouse.jobs.maintenance import (
    in_files,
    replace_clustered,
    was_written_clustered,
)
from quarterhouse.operators.diff import keyed_diff
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans import gold, tables
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.tables import SNAPSHOT_KEY, TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import run_in_parallel, clone_session_with_task_per_file
from quarterhouse.sources.footers import mark_as_sorted, sort_for_write


def build_star(warehouse: Warehouse, neighbourhood_lookup: DataFrame) -> None:
    """Rebuild all six gold tables from the warehouse's silver tables.

    If silver is freshly loaded, both fact tables are written clustered and need no rewrite.
    """
    listings = warehouse.read(tables.SILVER_LISTINGS)
    calendar = warehouse.read(tables.SILVER_CALENDAR)
    neighbourhoods = gold.dim_neighbourhood(neighbourhood_lookup)

    def store_listing_fact() -> None:
        spec = tables.FACT_LISTING_SNAPSHOT
        fact_df = gold.fact_listing_snapshot(listings, neighbourhoods)
        partition_row_counts = [
            row["count"]
            for row in listings.groupBy(*spec.partition_by).count().collect()
        ]
        replace_clustered(
            warehouse.table(spec), in_files(spec, fact_df, partition_row_counts)
        )

    def store_calendar_fact() -> None:
        table = warehouse.table(tables.FACT_CALENDAR_AVAILABILITY)
        is_clustered = was_written_clustered(warehouse.table(tables.SILVER_CALENDAR))
        fact_df = _build_calendar_fact(
            warehouse, lit(True), unsorted=lit(not is_clustered)
        )
        if is_clustered:
            replace_clustered(table, fact_df)
        else:
            table.replace(fact_df, arranged=True)

    run_in_parallel(
        warehouse.spark,
        store_calendar_fact,
        store_listing_fact,
        lambda: warehouse.store(tables.DIM_NEIGHBOURHOOD, neighbourhoods),
        lambda: warehouse.store(tables.DIM_DATE, gold.dim_date(calendar)),
        lambda: warehouse.store(
            tables.DIM_LISTING_CURRENT, gold.dim_listing_current(listings)
        ),
        lambda: warehouse.store(
            tables.DIM_HOST_CURRENT, gold.dim_host_current(listings)
        ),
    )


def count_star_rows(warehouse: Warehouse) -> DataFrame:
    """Return row counts per gold table and city."""
    df = union_strict(
        _select_with_table_and_city(spec, warehouse.read(spec))
        for spec in tables.STAR_SCHEMA_SPECS
    )
    return df.groupBy("table_name", "city").agg(count("*").alias("row_count"))


def refresh_star(
    warehouse: Warehouse, bronze_listings: DataFrame, bronze_calendar: DataFrame
) -> DataFrame:
    """Merge new snapshots or late corrections into silver and gold, and return change counts.

    Rewrites are limited to the affected snapshots of the calendar fact and the affected cities of
    the other tables. The refresh is idempotent, and a rerun completes an interrupted one.
    """
    before_by_table = {spec: warehouse.read(spec) for spec in tables.STAR_SCHEMA_SPECS}
    listing_snapshots, calendar_snapshots = merge_silver(
        warehouse, bronze_listings, bronze_calendar
    )
    sync_star_from_silver(warehouse, listing_snapshots, calendar_snapshots)
    rewrite_filters = {
        tables.FACT_LISTING_SNAPSHOT: listing_snapshots.rows,
        tables.FACT_CALENDAR_AVAILABILITY: calendar_snapshots.rows,
        tables.DIM_LISTING_CURRENT: listing_snapshots.city_rows,
        tables.DIM_HOST_CURRENT: listing_snapshots.city_rows,
        tables.DIM_DATE: lit(True),
    }
    changes_df = union_strict(
        _classify_changes(
            spec, before_by_table[spec], warehouse.read(spec), rewrite_filter
        )
        for spec, rewrite_filter in rewrite_filters.items()
    )
    change_type = col("change")
    return changes_df.groupBy("table_name", "city").agg(
        count_if(change_type != "INSERTED").alias("rows_before"),
        count_if(change_type == "INSERTED").alias("rows_inserted"),
        count_if(change_type == "UPDATED").alias("rows_updated"),
        count_if(change_type == "DELETED").alias("rows_deleted"),
        count_if(change_type != "DELETED").alias("rows_after"),
    )


def take_in(
    warehouse: Warehouse, bronze_listings: DataFrame, bronze_calendar: DataFrame
) -> None:
    """Like `refresh_star`, but also update both SCD2 tables and skip the change report.

    Listings and calendars share no tables, so they run in parallel with no barrier between layers.
    """

    def ingest_listings() -> None:
        affected_snapshots = merge_silver_listings(warehouse, bronze_listings)
        _sync_listings(warehouse, affected_snapshots)
        sync_histories_from_fact(warehouse, affected_snapshots)

    def ingest_calendar() -> None:
        _sync_calendar(warehouse, merge_silver_calendar(warehouse, bronze_calendar))

    run_in_parallel(warehouse.spark, ingest_listings, ingest_calendar)


def sync_star_from_silver(
    warehouse: Warehouse,
    listing_snapshots: SnapshotSet,
    calendar_snapshots: SnapshotSet,
) -> None:
    """Propagate changes in the given silver listing and calendar snapshots to the star schema."""
    run_in_parallel(
        warehouse.spark,
        lambda: _sync_listings(warehouse, listing_snapshots),
        lambda: _sync_calendar(warehouse, calendar_snapshots),
    )


def _sync_listings(warehouse: Warehouse, snapshots: SnapshotSet) -> None:
    listings = warehouse.read(tables.SILVER_LISTINGS).where(snapshots.city_rows)
    neighbourhoods = warehouse.read(tables.DIM_NEIGHBOURHOOD)
    fact_df = gold.fact_listing_snapshot(listings.where(snapshots.rows), neighbourhoods)

    # Rebuild whole cities: if a listing changes host, the former host reverts to older rows found only in silver.
    def replace_city_partitions(
        spec: TableSpec, build_dimension: Callable[[DataFrame], DataFrame]
    ) -> None:
        warehouse.table(spec).replace_partitions(
            build_dimension(listings), snapshots.cities
        )

    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.store_snapshots(
            tables.FACT_LISTING_SNAPSHOT, snapshots, fact_df
        ),
        lambda: replace_city_partitions(
            tables.DIM_LISTING_CURRENT, gold.dim_listing_current
        ),
        lambda: replace_city_partitions(tables.DIM_HOST_CURRENT, gold.dim_host_current),
    )


def _sync_calendar(warehouse: Warehouse, snapshots: SnapshotSet) -> None:
    calendar = warehouse.read(tables.SILVER_CALENDAR).where(snapshots.rows)
    dates_df = (
        warehouse.read(tables.DIM_DATE)
        .select("date")
        .unionByName(calendar.select("date"))
    )

    # Write the date dimension before the fact table, so readers never see an orphaned date key.
    warehouse.store(tables.DIM_DATE, gold.dim_date(dates_df))
    fact_table = warehouse.table(tables.FACT_CALENDAR_AVAILABILITY)
    fact_df = _build_calendar_fact(
        warehouse, snapshots.rows, find_unsorted_calendars(warehouse, snapshots).rows
    )
    fact_table.replace_partitions(fact_df, snapshots.pairs, arranged=True)


def _build_calendar_fact(
    warehouse: Warehouse, snapshot_filter: Column, unsorted: Column
) -> DataFrame:
    """Build the calendar fact with one task per silver file, to preserve clustering.

    A snapshot's files hold disjoint listing ranges. Late corrections have a separate file, which
    is left for compaction. Only files of `unsorted` snapshots are buffered and sorted; the rest
    stream through their tasks.
    """
    spec = tables.FACT_CALENDAR_AVAILABILITY
    calendar = Warehouse(
        clone_session_with_task_per_file(warehouse.spark), warehouse.path
    ).read(tables.SILVER_CALENDAR)
    fact_df = gold.fact_calendar_availability(calendar.where(snapshot_filter))
    newly_sorted_df = sort_for_write(
        fact_df.where(unsorted), spec.partition_by, spec.cluster_by
    )
    return mark_as_sorted(fact_df.where(~unsorted), spec.cluster_by).unionByName(
        newly_sorted_df
    )


def _classify_changes(
    spec: TableSpec, before_df: DataFrame, after_df: DataFrame, rewrite_filter: Column
) -> DataFrame:
    """Label each row with its change type.

    The diff skips rows outside `rewrite_filter` and snapshots that are new to a fact table.
    """
    is_fact = set(SNAPSHOT_KEY) <= set(spec.key)
    diff_filter = (
        SnapshotSet.of(before_df.where(rewrite_filter)).rows
        if is_fact
        else rewrite_filter
    )
    diff_df = keyed_diff(
        before_df.where(diff_filter), after_df.where(diff_filter), spec.key
    )
    inferred_change = when(rewrite_filter, "INSERTED").otherwise("KEPT")
    inferred_df = after_df.where(~diff_filter).withColumn("change", inferred_change)
    return union_strict(
        _select_with_table_and_city(spec, df, "change") for df in (diff_df, inferred_df)
    )


def _select_with_table_and_city(
    spec: TableSpec, df: DataFrame, *columns: str
) -> DataFrame:
    city = col("city") if "city" in spec.key else lit(None).cast("string")
    return df.select(lit(spec.name).alias("table_name"), city.alias("city"), *columns)
