"""Quality report entry points. `data_dir` holds a warehouse or bronze extracts (see `Layers`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterhouse.operators.slices import partition_filter_from_rows
from quarterhouse.plans import silver
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.tables import SNAPSHOT_KEY
from quarterhouse.quality import audits, deliveries, profiling
from quarterhouse.sources.landing import LISTINGS


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset and snapshot in bronze, silver and gold."""
    return audits.layer_row_counts(Layers(spark, data_dir))


def price_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source listing rows with a missing or unparseable price, per snapshot and overall."""
    return profiling.null_rate(
        Layers(spark, data_dir).parsed_listings, SNAPSHOT_KEY, "price"
    )


def calendar_price_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the publisher still populates calendar prices, per quarter and overall."""
    calendar = _with_quarter_label(Layers(spark, data_dir).bronze_calendar)
    return profiling.column_completeness(calendar, ["quarter_label"], "price")


def calendar_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source calendar rows with inverted stay limits, invalid availability or a null date."""
    calendar = Layers(spark, data_dir).parsed_calendar
    return profiling.quality_counts(
        calendar, SNAPSHOT_KEY, deliveries.calendar_checks()
    )


def room_type_mapping_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw room type with its normalized silver value, most frequent first."""
    listings = Layers(spark, data_dir).bronze_listings
    return profiling.mapping_frequency(
        listings, "room_type", silver.normalize_room_type, "room_type_normalized"
    )


def listings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing column per quarter to detect drops in completeness or format drift."""
    listings = _with_quarter_label(Layers(spark, data_dir).bronze_listings)
    return profiling.profile_text_columns(
        listings, ["quarter_label"], LISTINGS.expected_columns, silver.LISTING_PARSERS
    )


def dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows removed by deduplication and duplicate keys with conflicting values."""
    layers = Layers(spark, data_dir)
    return deliveries.dedupe_report(layers.parsed_listings, layers.parsed_calendar)


def silver_calendar_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the silver calendar in key order."""
    layers = Layers(spark, data_dir)

    # Prune to the first ten snapshots: none is empty, so they must contain the first ten rows.
    first_snapshots = profiling.preview(
        layers.typed_calendar.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY
    )
    candidates = layers.silver_calendar.where(
        partition_filter_from_rows(first_snapshots, SNAPSHOT_KEY)
    )
    return profiling.preview(candidates, [*SNAPSHOT_KEY, "listing_id", "date"])


def calendar_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges within each listing's calendar."""
    return deliveries.calendar_coverage_gaps(Layers(spark, data_dir).typed_calendar)


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned fact rows per snapshot, which star schema inner joins would drop."""
    layers = Layers(spark, data_dir)
    listing_fact = layers.listings("host_id", "neighbourhood_key")
    return audits.star_integrity_report(listing_fact, layers.calendar())


def host_snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts whose listings have conflicting host attributes within a snapshot."""
    return audits.host_snapshot_conflicts(Layers(spark, data_dir).host_listings)


def history_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host values that the SCD2 history missed because they changed to or from null."""
    layers = Layers(spark, data_dir)
    return audits.history_snapshot_reconciliation(layers.host_listings, layers.dim_host)


def _with_quarter_label(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.withColumn("quarter_label", col("_source_quarter"))
