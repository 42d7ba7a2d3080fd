"""Diagnostics for the snapshot, date and location coverage of the ingested data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit

from quarterhouse.functions.dates import date_key
from quarterhouse.functions.keys import surrogate_key
from quarterhouse.operators.spine import date_spine, value_bounds
from quarterhouse.operators.unions import union_allow_missing
from quarterhouse.plans import gold, history
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.silver import select_lineage
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY, SNAPSHOT_KEY
from quarterhouse.quality.profiling import row_counts


def delivered_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listings snapshot with its city's previous and next one, to reveal gaps."""
    return history.snapshot_sequence(
        select_lineage(Layers(spark, data_dir).bronze_listings)
    )


def calendar_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per calendar snapshot and ingest time, for initial and late-arriving batches."""
    lineage = select_lineage(Layers(spark, data_dir).bronze_calendar)
    return row_counts(lineage, lineage.columns)


def snapshots_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each quarter's calendar snapshots, largest first, to show which dominate load time."""
    sizes = row_counts(
        select_lineage(Layers(spark, data_dir).bronze_calendar), SNAPSHOT_KEY
    )
    return sizes.orderBy("quarter_label", desc("row_count"), "city")


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, latest quarter and last ingest time per dataset and city.

    Lookup tables only have a row count.
    """
    layers = Layers(spark, data_dir)
    bronze = {
        "listings": layers.bronze_listings,
        "calendar": layers.bronze_calendar,
        "neighbourhoods": layers.bronze_neighbourhoods,
    }
    combined = union_allow_missing(
        df.withColumn("dataset", lit(name)) for name, df in bronze.items()
    )
    return combined.groupBy("dataset", col("_source_city").alias("city")).agg(
        count("*").alias("row_count"),
        F.max("_source_quarter").alias("newest_quarter"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def calendar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum date of each calendar snapshot."""
    return value_bounds(Layers(spark, data_dir).typed_calendar, "date", SNAPSHOT_KEY)


def uncovered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates within each snapshot's range that have no calendar rows."""
    covered = (
        Layers(spark, data_dir).typed_calendar.select(*SNAPSHOT_KEY, "date").distinct()
    )
    spine = date_spine(value_bounds(covered, "date", SNAPSHOT_KEY), "date")
    return spine.join(covered, covered.columns, "left_anti")


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source calendar rows per date and date key; placeholder dates show up as spikes."""
    daily_counts = row_counts(Layers(spark, data_dir).parsed_calendar, ["date"])
    return daily_counts.select(
        "date", date_key(col("date")).alias("date_key"), "row_count"
    )


def neighbourhood_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver listing's neighbourhood as delivered, beside the key that was found for it."""
    layers = Layers(spark, data_dir)
    keyed = gold.with_neighbourhood_key(
        layers.silver_listings, layers.dim_neighbourhood
    )
    return keyed.select(*LISTING_SNAPSHOT_KEY, "neighbourhood", "neighbourhood_key")


def unknown_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing neighbourhoods missing from the lookup, with the key each would be given."""
    name = col("neighbourhood")
    lookups = neighbourhood_lookups(spark, data_dir)
    unmatched = lookups.where(name.isNotNull() & isnull("neighbourhood_key"))
    counts = row_counts(unmatched, ["city", "neighbourhood"])
    return counts.withColumn("neighbourhood_key", surrogate_key(col("city"), name))
