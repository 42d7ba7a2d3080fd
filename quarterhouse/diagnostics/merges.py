"""Intermediate results of the SCD2 history builds, mainly the merge of the latest quarter."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from quarterhouse.functions.flags import transition_label
from quarterhouse.operators import scd2
from quarterhouse.operators.scd2 import END_QUARTER_COLUMN, QUARTER_COLUMN, START
from quarterhouse.operators.slices import distinct_values
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans import history
from quarterhouse.plans.history import HOST_DIMENSION, LISTING_DIMENSION
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.tables import DIM_LISTING
from quarterhouse.quality.profiling import row_counts
from quarterhouse.session import materialize


def chosen_host_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and listing count that host history uses for each host and snapshot."""
    return history.host_snapshots(Layers(spark, data_dir).host_listings)


def latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's full latest row, the source of both current dimensions."""
    return Layers(spark, data_dir).latest_listings


def first_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial listing history, built from the earliest quarter."""
    fact = Layers(spark, data_dir).listings(*LISTING_DIMENSION.tracked)
    first_quarter = min(distinct_values(fact, QUARTER_COLUMN), default="")
    return scd2.init_history(
        fact.where(col(QUARTER_COLUMN) == first_quarter),
        LISTING_DIMENSION,
        first_quarter,
    )


def newest_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarter's keys and tracked columns to be merged into listing history."""
    return _prepare_latest_merge(spark, data_dir).snapshot


def newest_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest quarter's NEW, CHANGED, UNCHANGED and ABSENT listings per city."""
    return row_counts(
        _prepare_latest_merge(spark, data_dir).compared(), ["city", "outcome"]
    )


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarter's listings that have no previous version."""
    return _prepare_latest_merge(spark, data_dir).arrivals("NEW")


def changed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that changed in the latest quarter, with their new values."""
    return _prepare_latest_merge(spark, data_dir).arrivals("CHANGED")


def listing_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that changed in the latest quarter and the columns that differ."""
    existing = col("stored")
    incoming = col("arrived")
    changed_columns = [
        when(existing[name] != incoming[name], name)
        for name in LISTING_DIMENSION.tracked
    ]
    changed = (
        _prepare_latest_merge(spark, data_dir)
        .compared()
        .where(col("outcome") == "CHANGED")
    )
    return changed.select(
        *LISTING_DIMENSION.key,
        concat_ws(",", *changed_columns).alias("changed_columns"),
    )


def opened_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions inserted for new and changed listings in the latest quarter."""
    merge = _prepare_latest_merge(spark, data_dir)
    inserts = union_strict(map(merge.arrivals, ["NEW", "CHANGED"]))
    return scd2.init_history(inserts, LISTING_DIMENSION, merge.quarter)


def closed_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions closed by the latest quarter's merge."""
    merge = _prepare_latest_merge(spark, data_dir)
    return merge.applied().where(col(END_QUARTER_COLUMN) == merge.quarter)


def remerged_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing history with the latest quarter merged again, without saving the result."""
    return _prepare_latest_merge(spark, data_dir).applied()


def host_version_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each closed host version with the current one, as used to detect status changes."""
    pairs = scd2.version_pairs(Layers(spark, data_dir).dim_host, HOST_DIMENSION)
    version_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("earlier", "later")
        for name in (START, *HOST_DIMENSION.tracked)
    ]
    return pairs.select(*HOST_DIMENSION.key, *version_columns)


def host_change_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count host version pairs per city and change type: superhost lost, gained or other."""
    statuses = col("earlier_host_is_superhost"), col("later_host_is_superhost")
    pairs = host_version_pairs(spark, data_dir)
    labelled = pairs.withColumn("change_type", transition_label(*statuses, "SUPERHOST"))
    return row_counts(labelled, ["city", "change_type"])


class _MergeInputs(NamedTuple):
    before: DataFrame
    snapshot: DataFrame
    quarter: str

    def compared(self) -> DataFrame:
        return scd2.detect_changes(self.before, self.snapshot, LISTING_DIMENSION)

    def arrivals(self, outcome: str) -> DataFrame:
        return (
            self.compared()
            .where(col("outcome") == outcome)
            .select(*LISTING_DIMENSION.key, "arrived.*")
        )

    def applied(self) -> DataFrame:
        return scd2.apply_snapshot(
            self.before, self.snapshot, LISTING_DIMENSION, self.quarter
        )


def _prepare_latest_merge(spark: SparkSession, data_dir: str) -> _MergeInputs:
    layers = Layers(spark, data_dir)
    snapshots = materialize(
        layers.listings(*LISTING_DIMENSION.tracked), partition_by=QUARTER_COLUMN
    )
    latest_quarter = max(distinct_values(snapshots, QUARTER_COLUMN), default="")
    versions = layers.warehouse.read_if_stored(DIM_LISTING)
    if versions is None:
        versions = history.dim_listing(
            snapshots.where(col(QUARTER_COLUMN) < latest_quarter)
        )
    return _MergeInputs(
        scd2.roll_back_history(versions, latest_quarter),
        snapshots.where(col(QUARTER_COLUMN) == latest_quarter),
        latest_quarter,
    )
