"""Build the silver tables from bronze, either as a full refresh or incrementally."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Set
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_if,
    isnull,
    octet_length,
)

from quarterhouse.functions.measures import total
from quarterhouse.jobs.maintenance import replace_clustered, was_written_clustered
from quarterhouse.jobs.task_log import QualityMetric
from quarterhouse.operators.day_blocks import (
    BLOCK_COLUMN,
    CROWD_ROWS,
    DAYS_PER_BLOCK,
    days_per_row,
    is_packed,
    pack,
)
from quarterhouse.operators.diff import keyed_diff
from quarterhouse.operators.slices import partition_filter
from quarterhouse.operators.survivors import semi_join_on_key, anti_join_on_key
from quarterhouse.plans import silver
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.tables import (
    BRONZE_CALENDAR,
    BRONZE_LISTINGS,
    LISTING_SNAPSHOT_KEY,
    SILVER_CALENDAR,
    SILVER_LISTINGS,
    SNAPSHOT_KEY,
    SOURCE_SNAPSHOT_KEY,
    TableSpec,
)
from quarterhouse.plans.warehouse import OLDEST_QUARTER, Warehouse
from quarterhouse.quality.deliveries import calendar_checks
from quarterhouse.session import (
    CONCURRENT_WRITE_SETTINGS,
    SORTED_WRITE_SETTINGS,
    cached,
    run_in_parallel,
    with_settings,
)

# Size limit for broadcasting the keys of corrected listings.
MAX_CORRECTION_KEY_BYTES = 16 << 20
_KEY_OVERHEAD_BYTES = 64

# Each range partition of listings is one task and writes one file per snapshot it spans.
LEAST_RANGE_DAYS = 150_000
MOST_RANGE_DAYS = 20_000_000

# Progress key for the calendar version a merge wrote and the snapshots it fully deduplicated
# and sorted.
_SORTED_SNAPSHOTS_KEY = "settled_whole"

# Writes a DataFrame whose partitioning already matches the target file layout.
WriteFn = Callable[[DataFrame], None]


def build_silver(
    warehouse: Warehouse, bronze_listings: DataFrame, bronze_calendar: DataFrame
) -> None:
    """Overwrite both silver tables in parallel."""
    run_in_parallel(
        warehouse.spark,
        lambda: build_silver_calendar(warehouse, bronze_calendar),
        lambda: build_silver_listings(warehouse, bronze_listings),
    )


def build_silver_listings(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite silver listings and return the stored table."""
    table = warehouse.table(SILVER_LISTINGS)
    cleaned = silver.clean_listings(bronze)
    _replace_listings(warehouse, table.arrange(SILVER_LISTINGS.conform(cleaned)))
    return table.read()


def build_silver_calendar(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite the silver calendar and return the stored table."""
    table = warehouse.table(SILVER_CALENDAR)
    replace_clustered(table, build_clustered_calendar(bronze))
    return table.read()


def build_clustered_calendar(bronze: DataFrame) -> DataFrame:
    """Build the silver calendar, range-partitioned and sorted by listing, to write by snapshot."""
    bronze = with_settings(bronze, SORTED_WRITE_SETTINGS)
    return _deduplicate_calendar(bronze, *silver.estimate_calendar_skew(bronze))


def load_silver_listings(warehouse: Warehouse) -> list[QualityMetric]:
    """Overwrite silver listings from stored bronze, counting null prices and duplicates."""
    write_fn = partial(_replace_listings, warehouse)
    return _clean_listings(warehouse, warehouse.read(BRONZE_LISTINGS), write_fn)


def load_silver_calendar(warehouse: Warehouse) -> list[QualityMetric]:
    """Overwrite the silver calendar from stored bronze, counting check failures and duplicates."""
    write_fn = partial(replace_clustered, warehouse.table(SILVER_CALENDAR))
    return _clean_calendar(warehouse.read(BRONZE_CALENDAR), write_fn)


def merge_silver(
    warehouse: Warehouse, bronze_listings: DataFrame, bronze_calendar: DataFrame
) -> list[SnapshotSet]:
    """Upsert incoming rows into both silver tables and return each table's affected snapshots."""
    return run_in_parallel(
        warehouse.spark,
        lambda: merge_silver_listings(warehouse, bronze_listings),
        lambda: merge_silver_calendar(warehouse, bronze_calendar),
    )


def merge_silver_listings(
    warehouse: Warehouse, bronze: DataFrame, spec: TableSpec = SILVER_LISTINGS
) -> SnapshotSet:
    """Upsert incoming rows into silver listings and return the affected snapshots.

    Existing and incoming rows are deduplicated by the same rule as in a full build, so the result
    is the same however the rows are batched, ordered or replayed. Rows from retired quarters are
    ignored.
    """
    bronze = _exclude_retired_quarters(warehouse, bronze)
    affected = SnapshotSet.of(silver.select_lineage(bronze))
    existing = warehouse.read_or_empty(spec).where(affected.rows)
    incoming = spec.conform(silver.parse_listings(bronze))
    warehouse.store_snapshots(
        spec, affected, silver.dedupe_listings(existing.unionByName(incoming))
    )
    return affected


def merge_silver_calendar(
    warehouse: Warehouse, bronze: DataFrame, key_bytes: int = MAX_CORRECTION_KEY_BYTES
) -> SnapshotSet:
    """Upsert calendar rows like `merge_silver_listings`, rewriting only the affected snapshots.

    Only listings with incoming rows are shuffled and deduplicated again. Their keys are broadcast,
    so all other rows of their snapshots are copied to the new files without a shuffle. Snapshots
    whose keys would push the broadcast over `key_bytes` are deduplicated in full.
    """
    table = warehouse.table(SILVER_CALENDAR)
    bronze = _exclude_retired_quarters(warehouse, bronze)
    existing = warehouse.read_or_empty(SILVER_CALENDAR)
    bronze = with_settings(bronze, SORTED_WRITE_SETTINGS)
    with cached(silver.calendar_listings(bronze)) as listings:
        affected, corrected = _select_corrected_snapshots(
            listings, table.partitions(), key_bytes
        )
        incoming_keys = broadcast(listings.where(corrected.rows))
        partial_merge_df = existing.where(corrected.rows)
        full_merge_df = existing.where((affected - corrected).rows)
        existing_blocks = pack(
            semi_join_on_key(
                partial_merge_df, incoming_keys, LISTING_SNAPSHOT_KEY
            ).unionByName(full_merge_df),
            "date",
        )

        # To size the range partitions, assume one block of existing days per corrected listing.
        row_estimate_expr = (
            total(silver.DELIVERED_ROWS_COLUMN)
            + count_if(corrected.rows) * DAYS_PER_BLOCK
        )
        estimated_rows, max_listing_rows = listings.agg(
            row_estimate_expr, F.max(silver.DELIVERED_ROWS_COLUMN)
        ).first()
        merged = _deduplicate_calendar(
            bronze,
            estimated_rows + full_merge_df.count(),
            (max_listing_rows or 0) > CROWD_ROWS,
            existing_blocks,
        )
        unchanged = with_settings(
            anti_join_on_key(partial_merge_df, incoming_keys, LISTING_SNAPSHOT_KEY),
            CONCURRENT_WRITE_SETTINGS,
        )
        progress = {
            _SORTED_SNAPSHOTS_KEY: [
                table.version() + 1,
                list((affected - corrected).pairs),
            ]
        }
        table.replace_partitions(
            unchanged, progress=progress, arranged=True, beside=[merged]
        )
    return affected


def find_unsorted_calendars(
    warehouse: Warehouse, snapshots: SnapshotSet
) -> SnapshotSet:
    """Return the `snapshots` whose files were not sorted by listing in the latest silver write."""
    table = warehouse.table(SILVER_CALENDAR)
    if was_written_clustered(table):
        return SnapshotSet()
    version, sorted_snapshots = table.progress().get(_SORTED_SNAPSHOTS_KEY, (None, ()))
    if version != table.version():
        return snapshots
    return snapshots - SnapshotSet(frozenset(map(tuple, sorted_snapshots)))


def rebuild_silver_snapshots(
    warehouse: Warehouse,
    listing_snapshots: SnapshotSet,
    calendar_snapshots: SnapshotSet,
) -> list[QualityMetric]:
    """Rebuild the given snapshots from stored bronze and return the same metrics as a full load.

    Rows that are no longer in bronze are deleted.
    """

    def read_bronze(spec: TableSpec, snapshots: SnapshotSet) -> DataFrame:
        return warehouse.read(spec).where(
            partition_filter(SOURCE_SNAPSHOT_KEY, snapshots.pairs)
        )

    def rebuild_listings() -> list[QualityMetric]:
        write_fn = partial(
            warehouse.store_snapshots, SILVER_LISTINGS, listing_snapshots, arranged=True
        )
        return _clean_listings(
            warehouse, read_bronze(BRONZE_LISTINGS, listing_snapshots), write_fn
        )

    def rebuild_calendars() -> list[QualityMetric]:
        table = warehouse.table(SILVER_CALENDAR)
        write_fn = partial(
            table.replace_partitions, partitions=calendar_snapshots.pairs, arranged=True
        )
        return _clean_calendar(
            read_bronze(BRONZE_CALENDAR, calendar_snapshots), write_fn
        )

    steps = [rebuild_listings] * bool(listing_snapshots) + [rebuild_calendars] * bool(
        calendar_snapshots
    )
    return list(chain(*run_in_parallel(warehouse.spark, *steps)))


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each merged silver listing with its merge action: KEPT, UPDATED or INSERTED."""
    changes = keyed_diff(before, after, SILVER_LISTINGS.key)
    labelled = changes.withColumnRenamed("change", "merge_action").select("*", "new.*")
    return labelled.select(*after.columns, "merge_action")


def _deduplicate_calendar(
    bronze: DataFrame,
    estimated_rows: int,
    is_skewed: bool,
    existing_blocks: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate `bronze` and `existing_blocks`, returning their `sorted_calendar_days`.

    `estimated_rows` is the approximate number of listing-days across both inputs.
    """
    layout = {
        "clustered": True,
        "tasks": _estimate_num_partitions(bronze.sparkSession, estimated_rows),
        "crowded": is_skewed,
    }
    return silver.sorted_calendar_days(
        silver.calendar_blocks(bronze, settled=existing_blocks, **layout)
    )


def _estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the range partition count: a multiple of the core count if there are enough rows."""
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(num_rows / (cores * MOST_RANGE_DAYS))
    return max(1, min(cores * partitions_per_core, num_rows // LEAST_RANGE_DAYS))


def _exclude_retired_quarters(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    oldest_quarter = warehouse.oldest_quarter()
    return (
        bronze.where(col("_source_quarter") >= oldest_quarter)
        if oldest_quarter
        else bronze
    )


def _select_corrected_snapshots(
    listings: DataFrame, existing_snapshots: Set[tuple], key_bytes: int
) -> tuple[SnapshotSet, SnapshotSet]:
    """Return all snapshots in `listings`, and the smallest existing ones that fit in `key_bytes`.

    A new snapshot has no existing rows to exclude from the shuffle, so broadcasting its keys would
    only waste space.
    """
    key_size = octet_length(concat_ws("", *LISTING_SNAPSHOT_KEY)) + _KEY_OVERHEAD_BYTES
    sizes = {
        row[:-1]: row[-1]
        for row in listings.groupBy(*SNAPSHOT_KEY).agg(F.sum(key_size)).collect()
    }
    candidates = sorted(sizes.keys() & existing_snapshots, key=sizes.get)
    num_selected = sum(
        running_total <= key_bytes
        for running_total in accumulate(map(sizes.get, candidates))
    )
    return SnapshotSet(frozenset(sizes)), SnapshotSet(
        frozenset(candidates[:num_selected])
    )


def _replace_listings(warehouse: Warehouse, rows: DataFrame) -> None:
    """Overwrite listings and reset the retention cutoff: a full build restores retired quarters."""
    warehouse.table(SILVER_LISTINGS).replace(
        rows, progress={OLDEST_QUARTER: ""}, arranged=True
    )


def _clean_listings(
    warehouse: Warehouse, bronze: DataFrame, write_fn: WriteFn
) -> list[QualityMetric]:
    checks = {"null_price_rows": isnull("price")}
    partitioned = warehouse.table(SILVER_LISTINGS).arrange(
        silver.tallied_listings(bronze, checks)
    )
    return _write_with_metrics(SILVER_LISTINGS, partitioned, checks, write_fn)


def _clean_calendar(bronze: DataFrame, write_fn: WriteFn) -> list[QualityMetric]:
    bronze = with_settings(bronze, SORTED_WRITE_SETTINGS)
    checks = calendar_checks(day=BLOCK_COLUMN)
    blocks = silver.tallied_calendar(
        bronze, checks, _estimate_num_partitions(bronze.sparkSession, bronze.count())
    )
    return _write_with_metrics(SILVER_CALENDAR, blocks, checks, write_fn)


def _write_with_metrics(
    spec: TableSpec, rows: DataFrame, check_names: Collection[str], write_fn: WriteFn
) -> list[QualityMetric]:
    """Write `rows` and return their quality metrics.

    Metrics are aggregated in the write tasks, the only tasks that Spark never double-counts.
    """
    observation = Observation()
    input_row_count = total(silver.DELIVERED_ROWS_COLUMN)
    rows = rows.observe(
        observation,
        input_row_count.alias(silver.DELIVERED_ROWS_COLUMN),
        (input_row_count - total(days_per_row(rows))).alias("rows_removed"),
        *(total(name).alias(name) for name in check_names),
    )
    write_fn(
        silver.sorted_calendar_days(rows) if is_packed(rows) else spec.conform(rows)
    )
    counts = observation.get
    total_rows = counts.pop(silver.DELIVERED_ROWS_COLUMN)
    return [
        QualityMetric(spec.name, None, metric, count, total_rows)
        for metric, count in counts.items()
    ]
