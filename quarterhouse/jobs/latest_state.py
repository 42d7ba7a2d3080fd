"""Maintain the latest state of each listing and night across overlapping calendar snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    desc,
    inline,
    lit,
    struct,
    when,
)

from quarterhouse.functions.dates import quarter_label
from quarterhouse.functions.flags import all_not_null
from quarterhouse.operators.day_blocks import (
    BLOCK_COLUMN,
    DAY_BITS_COLUMN,
    as_blocks,
    first_seen_days,
    pack,
    unpack,
)
from quarterhouse.operators.slices import partition_filter, distinct_partitions
from quarterhouse.plans.tables import CALENDAR_LATEST_STATE
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import materialize

LISTING_KEY = ("listing_id", "city")
STATE_COLUMNS = ("available", "minimum_nights", "maximum_nights")


def merge_latest_state(warehouse: Warehouse, calendar_df: DataFrame) -> None:
    """Merge a silver calendar, packed or not, into the stored state, one quarter at a time.

    An older snapshot never overwrites a newer one, so quarters can be merged repeatedly and in any
    order. The table is partitioned by city and stay quarter. A snapshot covers at most one year
    ahead, so it rewrites only a few partitions of its own city.
    """
    spec = CALENDAR_LATEST_STATE
    valid_df = as_blocks(calendar_df, "date").where(
        all_not_null("listing_id", BLOCK_COLUMN, "available")
    )
    valid_df = valid_df.select(
        *LISTING_KEY, *STATE_COLUMNS, BLOCK_COLUMN, DAY_BITS_COLUMN, "quarter_label"
    )
    snapshots_df = materialize(valid_df, partition_by="quarter_label")
    partitions = distinct_partitions(
        _explode_nights(_aggregate_covered_days(snapshots_df)),
        ["quarter_label", *spec.partition_by],
    )

    for quarter in sorted({quarter for quarter, _, _ in partitions}):
        is_affected = partition_filter(
            spec.partition_by, [key[1:] for key in partitions if key[0] == quarter]
        )
        stored_df = warehouse.read_or_empty(spec).where(is_affected)
        merged_df = _resolve_latest_state(
            pack(stored_df.drop("stay_quarter"), "date"),
            snapshots_df.where(col("quarter_label") == quarter),
        )
        nights_df = spec.conform(_explode_nights(merged_df.hint("rebalance", "city")))
        warehouse.table(spec).replace_partitions(nights_df, arranged=True)


def read_latest_state(warehouse: Warehouse) -> DataFrame:
    """Return the stored state, or an empty DataFrame if nothing has been merged yet."""
    return warehouse.read_or_empty(CALENDAR_LATEST_STATE).drop("stay_quarter")


def _aggregate_covered_days(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.groupBy("city", "quarter_label", BLOCK_COLUMN).agg(
        bit_or(DAY_BITS_COLUMN).alias(DAY_BITS_COLUMN)
    )


def _explode_nights(blocks_df: DataFrame) -> DataFrame:
    return unpack(blocks_df, "date").withColumn(
        "stay_quarter", quarter_label(col("date"))
    )


def _resolve_latest_state(stored_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return day blocks with the latest state and earliest `first_quarter` of each night.

    The incoming snapshot takes precedence within a quarter, so a corrected one can be re-merged.
    Neither input has duplicate nights, so each window partition has at most 128 rows.
    """
    quarter = col("quarter_label")
    incoming_df = snapshot_df.withColumns(
        {"first_quarter": quarter, "latest_quarter": quarter, "is_new": lit(True)}
    )
    candidates_df = stored_df.withColumn("is_new", lit(False)).unionByName(
        incoming_df.drop("quarter_label")
    )

    block_key = [*LISTING_KEY, BLOCK_COLUMN]
    ranked_df = candidates_df.withColumns(
        {
            "newest": first_seen_days(
                block_key, [desc("latest_quarter"), desc("is_new")]
            ),
            "oldest": first_seen_days(block_key, ["first_quarter"]),
        }
    )

    # Nights that take their latest state from the same block may differ in `first_quarter`.
    first_seen = when(col("oldest") != 0, struct("first_quarter", "oldest"))
    first_seen_entries = collect_list(first_seen).over(Window.partitionBy(*block_key))
    return (
        ranked_df.withColumn("origins", first_seen_entries)
        .select(
            *block_key, *STATE_COLUMNS, "latest_quarter", "newest", inline("origins")
        )
        .withColumn(DAY_BITS_COLUMN, col("newest").bitwiseAND(col("oldest")))
        .where(col(DAY_BITS_COLUMN) != 0)
    )
