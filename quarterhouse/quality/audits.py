"""Reconciliation and integrity checks across the layers, star schema and SCD2 dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)

from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.measures import total, sum_if
from quarterhouse.operators.day_blocks import BLOCK_COLUMN, as_days, days_per_row
from quarterhouse.operators.scd2 import QUARTER_COLUMN, START, join_as_of
from quarterhouse.operators.unions import union_allow_missing
from quarterhouse.plans import gold, silver, tables
from quarterhouse.plans.history import HOST_DIMENSION, host_snapshots
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY, SNAPSHOT_KEY, TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.quality.profiling import row_counts
from quarterhouse.reports.hosts import superhost_status_changes
from quarterhouse.session import materialize, run_in_parallel
from quarterhouse.sources.landing import DATASETS

LAYER_COUNTS = ("bronze_rows", "silver_rows", "gold_rows")


def layer_row_counts(layers: Layers) -> DataFrame:
    """Count rows per dataset and snapshot in each layer.

    Stored tables are counted directly. If a silver table is missing, a single pass over bronze
    derives both it and the bronze row count. A missing fact table is derived from silver.
    Neighbourhoods have no quarter and no silver table.
    """
    read_if_stored = layers.warehouse.read_if_stored

    def count_rows(
        df: DataFrame, layer: str, weight_column: str | None = None
    ) -> DataFrame:
        group_by = [name for name in SNAPSHOT_KEY if name in df.columns]
        return df.groupBy(*group_by).agg(
            F.sum(weight_column or lit(1)).alias(f"{layer}_rows")
        )

    def count_by_layer(
        bronze_df: DataFrame,
        to_silver: Callable,
        silver_spec: TableSpec,
        to_fact: Callable,
        fact_spec: TableSpec,
    ) -> list[DataFrame]:
        silver_df = read_if_stored(silver_spec)
        fact_df = read_if_stored(fact_spec)
        bronze_counts = count_rows(silver.select_lineage(bronze_df), "bronze")
        if silver_df is None:
            silver_with_counts = materialize(to_silver(bronze_df, {}))
            bronze_counts = count_rows(
                silver_with_counts, "bronze", silver.DELIVERED_ROWS_COLUMN
            )
            silver_df = as_days(silver_with_counts, "date")
        fact_df = to_fact(silver_df) if fact_df is None else fact_df
        return [
            bronze_counts,
            count_rows(silver_df, "silver"),
            count_rows(fact_df, "gold"),
        ]

    listing_counts, calendar_counts = run_in_parallel(
        layers.warehouse.spark,
        lambda: count_by_layer(
            layers.bronze_listings,
            silver.tallied_listings,
            tables.SILVER_LISTINGS,
            lambda df: gold.fact_listing_snapshot(df, layers.dim_neighbourhood),
            tables.FACT_LISTING_SNAPSHOT,
        ),
        lambda: count_by_layer(
            layers.bronze_calendar,
            silver.tallied_calendar,
            tables.SILVER_CALENDAR,
            gold.fact_calendar_availability,
            tables.FACT_CALENDAR_AVAILABILITY,
        ),
    )
    neighbourhoods = layers.bronze_neighbourhoods.select(
        col("_source_city").alias("city")
    )
    neighbourhood_counts = [
        count_rows(neighbourhoods, "bronze"),
        count_rows(layers.dim_neighbourhood, "gold"),
    ]
    counts = union_allow_missing(
        layer_counts.withColumn("dataset", lit(dataset.name))
        for dataset, dataset_counts in zip(
            DATASETS, (listing_counts, calendar_counts, neighbourhood_counts)
        )
        for layer_counts in dataset_counts
    )
    return counts.groupBy("dataset", *SNAPSHOT_KEY).agg(
        *(F.sum(c).alias(c) for c in LAYER_COUNTS)
    )


def snapshot_totals(
    warehouse: Warehouse, snapshots: DataFrame | None = None
) -> DataFrame:
    """Compute control totals per snapshot to reconcile an incremental load with a full load.

    Returns one row per snapshot in `snapshots`, which defaults to those in either fact table.
    """
    row_count = count("*")
    read = warehouse.read_or_empty

    def aggregate(
        df: DataFrame, quarter_column: str = QUARTER_COLUMN, **measures: Column
    ) -> DataFrame:
        aggs = (measure.alias(name) for name, measure in measures.items())
        return df.groupBy("city", col(quarter_column).alias(QUARTER_COLUMN)).agg(*aggs)

    table_totals = union_allow_missing(
        [
            aggregate(
                silver.select_lineage(read(tables.BRONZE_LISTINGS)),
                bronze_listing_rows=row_count,
            ),
            aggregate(
                silver.select_lineage(read(tables.BRONZE_CALENDAR)),
                bronze_calendar_rows=row_count,
            ),
            aggregate(
                read(tables.FACT_LISTING_SNAPSHOT),
                total_listings=row_count,
                matched_listings=count("neighbourhood_key"),
                avg_price=avg("price"),
            ),
            aggregate(
                read(tables.FACT_CALENDAR_AVAILABILITY),
                calendar_rows=row_count,
                total_listing_days=count("available"),
                booked_days=count_if(~col("available")),
            ),
            aggregate(read(tables.DIM_LISTING_CURRENT), current_listings=row_count),
            aggregate(read(tables.DIM_HOST_CURRENT), current_hosts=row_count),
            aggregate(read(tables.DIM_HOST), START, host_versions=row_count),
            aggregate(read(tables.DIM_LISTING), START, listing_versions=row_count),
            aggregate(
                superhost_status_changes(read(tables.DIM_HOST)),
                "current_status_as_of",
                status_changes=row_count,
            ),
        ]
    )
    final_aggs = [
        (F.max(name) if name == "avg_price" else total(name)).alias(name)
        for name in table_totals.columns[len(SNAPSHOT_KEY) :]
    ]
    if snapshots is None:
        return (
            table_totals.groupBy(*SNAPSHOT_KEY)
            .agg(*final_aggs)
            .where("total_listings + calendar_rows > 0")
        )
    requested_totals = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .join(table_totals, list(SNAPSHOT_KEY), "left")
    )
    return requested_totals.groupBy(*SNAPSHOT_KEY).agg(*final_aggs)


def star_integrity_report(
    listing_fact: DataFrame, calendar_fact: DataFrame
) -> DataFrame:
    """Count orphaned fact rows per snapshot, which star schema inner joins would silently drop."""
    listings = listing_fact.withColumn("is_listed", lit(True))
    day_count = days_per_row(calendar_fact)
    missing_date = isnull(
        next(
            c for c in ("date_key", "date", BLOCK_COLUMN) if c in calendar_fact.columns
        )
    )
    calendar_counts = calendar_fact.groupBy(*LISTING_SNAPSHOT_KEY).agg(
        F.sum(day_count).alias("days"),
        sum_if(missing_date, day_count).alias("undated_days"),
    )
    has_listing = isnotnull("is_listed")
    missing_neighbourhood = has_listing & isnull("neighbourhood_key")
    return (
        listings.join(calendar_counts, list(LISTING_SNAPSHOT_KEY), "full")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count_if(has_listing).alias("listing_rows"),
            count_if(missing_neighbourhood).alias("listings_without_neighbourhood"),
            count_if(has_listing & isnull("host_id")).alias("listings_without_host"),
            count_if(isnull("days")).alias("listings_without_calendar"),
            total("days").alias("calendar_rows"),
            sum_if(~has_listing, "days").alias("days_without_listing"),
            total("undated_days").alias("days_without_date"),
        )
    )


def host_snapshot_conflicts(listings: DataFrame) -> DataFrame:
    """Return hosts with conflicting attributes within a snapshot, and the resolved values."""
    resolved = F.max(struct(*HOST_DIMENSION.tracked))
    return (
        row_counts(listings, ["host_id", *SNAPSHOT_KEY, *HOST_DIMENSION.tracked])
        .where(all_not_null("host_id"))
        .groupBy("host_id", *SNAPSHOT_KEY)
        .agg(
            F.sum("row_count").alias("listing_count"),
            count_distinct("host_is_superhost").alias("status_values"),
            count_distinct("host_listings_count").alias("count_values"),
            resolved["host_is_superhost"].alias("chosen_is_superhost"),
            resolved["host_listings_count"].alias("chosen_listings_count"),
        )
        .where(greatest("status_values", "count_values") > 1)
    )


def history_snapshot_reconciliation(
    listings: DataFrame, host_history: DataFrame
) -> DataFrame:
    """Return host snapshots that differ from the SCD2 version in effect for their quarter.

    These mismatches occur because change detection ignores changes to or from null.
    """
    version = col("version")
    history_values = struct(
        *(version[name].alias(name) for name in HOST_DIMENSION.tracked)
    )
    return (
        join_as_of(host_snapshots(listings), host_history, HOST_DIMENSION)
        .where(struct(*HOST_DIMENSION.tracked) != history_values)
        .select(
            "host_id",
            *SNAPSHOT_KEY,
            version[START].alias(START),
            col("host_is_superhost").alias("snapshot_is_superhost"),
            version["host_is_superhost"].alias("history_is_superhost"),
            col("host_listings_count").alias("snapshot_listings_count"),
            version["host_listings_count"].alias("history_listings_count"),
        )
    )
