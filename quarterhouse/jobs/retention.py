"""Rolling retention by quarter: delete old snapshots from silver and gold, but keep SCD2 history."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from quarterhouse.jobs.histories import get_merged_snapshots
from quarterhouse.operators.scd2 import IS_CURRENT_COLUMN, QUARTER_COLUMN, START
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans import gold, tables
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.tables import TableSpec
from quarterhouse.plans.warehouse import OLDEST_QUARTER, Warehouse
from quarterhouse.session import map_in_parallel, run_in_parallel

ROW_COUNT_TABLES = (
    tables.SILVER_LISTINGS,
    tables.SILVER_CALENDAR,
    *tables.STAR_SCHEMA_SPECS,
    *tables.HISTORY_SPECS,
)


class UnmergedSnapshotsError(ValueError):
    """Raised when snapshots to be retired have not been merged into every SCD2 table."""


def retire_snapshots(warehouse: Warehouse, cutoff_quarter: str) -> None:
    """Delete the snapshots of all quarters before `cutoff_quarter` from silver and gold.

    The result matches a build from the retained snapshots, without rewriting their calendars.
    Bronze, the SCD2 tables and the neighbourhood keys are unchanged. Later merges, updates and
    streams ignore incoming data for a retired quarter; only a full load restores it.
    Silver is written last, so a rerun completes an interrupted run and is otherwise a no-op.
    See `maintenance.superseded_folders` for reclaiming the disk space.
    """
    if not re.fullmatch(r"\d{4}-Q[1-4]", cutoff_quarter):
        raise ValueError(f"{cutoff_quarter!r} is no quarter such as 2025-Q3")
    if cutoff_quarter <= warehouse.oldest_quarter():
        return
    is_retained = col(QUARTER_COLUMN) >= cutoff_quarter
    listings = warehouse.read(tables.SILVER_LISTINGS)
    expired = SnapshotSet.of(listings.where(~is_retained))
    for spec in tables.HISTORY_SPECS:
        if unmerged := expired - get_merged_snapshots(warehouse.table(spec)):
            raise UnmergedSnapshotsError(
                f"{spec.name} would never get {sorted(unmerged.pairs)}"
            )

    retained_filter = expired.city_rows & is_retained
    retained_df = listings.where(retained_filter)
    replacements = {
        tables.FACT_LISTING_SNAPSHOT: warehouse.read(
            tables.FACT_LISTING_SNAPSHOT
        ).where(retained_filter),
        tables.DIM_LISTING_CURRENT: gold.dim_listing_current(retained_df),
        tables.DIM_HOST_CURRENT: gold.dim_host_current(retained_df),
    }

    def replace_city_partitions(spec: TableSpec) -> None:
        warehouse.table(spec).replace_partitions(replacements[spec], expired.cities)

    run_in_parallel(
        warehouse.spark,
        lambda: _retire_calendars(warehouse, cutoff_quarter),
        lambda: map_in_parallel(warehouse.spark, replace_city_partitions, replacements),
    )
    silver_table = warehouse.table(tables.SILVER_LISTINGS)
    silver_table.replace_partitions(
        retained_df, expired.cities, progress={OLDEST_QUARTER: cutoff_quarter}
    )


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Count rows per snapshot in the silver, gold and SCD2 tables, to help size a retention window.

    An SCD2 version counts toward its start quarter. `current_versions` is null for non-SCD2 tables.
    City and quarter are null for tables without those columns.
    """

    def count_rows(spec: TableSpec) -> DataFrame:
        df = warehouse.read(spec).withColumnRenamed(START, QUARTER_COLUMN)

        def column_or_null(name: str) -> Column:
            return (
                col(name) if name in df.columns else lit(None).cast("string")
            ).alias(name)

        current_count = (
            count_if(IS_CURRENT_COLUMN)
            if spec in tables.HISTORY_SPECS
            else lit(None).cast("long")
        )
        grouped = df.groupBy(
            lit(spec.name).alias("table_name"),
            *map(column_or_null, tables.SNAPSHOT_KEY),
        )
        return grouped.agg(
            count("*").alias("row_count"), current_count.alias("current_versions")
        )

    return union_strict(map_in_parallel(warehouse.spark, count_rows, ROW_COUNT_TABLES))


def _retire_calendars(warehouse: Warehouse, cutoff_quarter: str) -> None:
    def drop_partitions(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        expired = [
            (city, quarter)
            for city, quarter in table.partitions()
            if quarter < cutoff_quarter
        ]
        table.replace_partitions(table.read().limit(0), expired, arranged=True)

    # Delete fact rows before trimming the date dimension, so readers never see an orphaned date key.
    drop_partitions(tables.FACT_CALENDAR_AVAILABILITY)
    drop_partitions(tables.SILVER_CALENDAR)
    warehouse.store(
        tables.DIM_DATE, gold.dim_date(warehouse.read(tables.SILVER_CALENDAR))
    )
