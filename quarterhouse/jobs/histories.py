"""Rebuild, incrementally merge and backfill the SCD2 host and listing history tables.

A merge or backfill reads and writes only the affected cities, and skips versions that were closed
before the earliest affected quarter (see `HistoryTable`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, when

from quarterhouse.functions.measures import sum_if
from quarterhouse.jobs.task_log import QualityMetric
from quarterhouse.operators import scd2
from quarterhouse.operators.diff import row_diff
from quarterhouse.operators.scd2 import (
    END_QUARTER_COLUMN,
    QUARTER_COLUMN,
    START,
    Dimension,
)
from quarterhouse.operators.slices import partition_filter
from quarterhouse.operators.unions import union_allow_missing, union_strict
from quarterhouse.plans import tables
from quarterhouse.plans.history import (
    HOST_DIMENSION,
    LISTING_DIMENSION,
    host_snapshots,
    listing_snapshots,
)
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.tables import TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import map_in_parallel
from quarterhouse.sources.table import Table


@dataclass(frozen=True)
class HistorySpec:
    """An SCD2 history table and the function that derives its snapshots from the listing fact."""

    spec: TableSpec
    dimension: Dimension
    snapshots: Callable[[DataFrame], DataFrame]

    def build(self, fact_df: DataFrame) -> DataFrame:
        return scd2.build_history(self.snapshots(fact_df), self.dimension)


HOST_HISTORY = HistorySpec(tables.DIM_HOST, HOST_DIMENSION, host_snapshots)
LISTING_HISTORY = HistorySpec(tables.DIM_LISTING, LISTING_DIMENSION, listing_snapshots)
HISTORIES = (HOST_HISTORY, LISTING_HISTORY)

MERGE_LOG_METRICS = ("new_entities", "changed_entities", "inserted_rows")


class QuarterOutOfOrderError(ValueError):
    """Raised when merging a quarter older than the latest merged one; use `backfill` instead."""


class IncompleteFactError(ValueError):
    """Raised when the fact data for a backfill is missing snapshots that were already merged."""


def get_merged_snapshots(table: Table) -> SnapshotSet:
    """Return the merged snapshots from table metadata, falling back to version start quarters."""
    if not table.exists():
        return SnapshotSet()
    if (recorded_pairs := table.progress().get("merged_snapshots")) is not None:
        return SnapshotSet(frozenset(map(tuple, recorded_pairs)))
    return SnapshotSet.of(table.read().withColumnRenamed(START, QUARTER_COLUMN))


def rebuild_history(
    warehouse: Warehouse, history: HistorySpec, fact_df: DataFrame
) -> DataFrame:
    """Rebuild a history from all snapshots in `fact_df` and return the stored table."""
    table = warehouse.table(history.spec)
    table.replace(
        history.build(fact_df), progress=_build_merge_metadata(SnapshotSet.of(fact_df))
    )
    return table.read()


def load_histories(warehouse: Warehouse) -> list[QualityMetric]:
    """Rebuild both histories from the stored listing fact and return change metrics per quarter."""
    fact_df = warehouse.read(tables.FACT_LISTING_SNAPSHOT)
    metrics = map_in_parallel(
        warehouse.spark,
        lambda history: _load_history(warehouse, history, fact_df),
        HISTORIES,
    )
    return list(chain(*metrics))


def merge_quarter(
    warehouse: Warehouse, history: HistorySpec, fact_df: DataFrame, quarter: str
) -> None:
    """Merge one quarter of `fact_df` into a history table, for the cities present in that quarter.

    Closed versions, new versions and merge metadata are committed atomically, so an interrupted
    merge leaves no partial state. The latest quarter may be merged again.
    """
    latest_quarter = max(
        get_merged_snapshots(warehouse.table(history.spec)).quarters, default=quarter
    )
    if quarter < latest_quarter:
        raise QuarterOutOfOrderError(
            f"{history.spec.name} holds {latest_quarter}, so {quarter} is too old"
        )
    _merge_snapshots(
        warehouse,
        history,
        fact_df,
        SnapshotSet.of(fact_df.where(col(QUARTER_COLUMN) == quarter)),
    )


def merge_new_quarters(
    warehouse: Warehouse,
    fact_df: DataFrame,
    histories: Sequence[HistorySpec] = HISTORIES,
) -> DataFrame:
    """Merge pending snapshots into each history in quarter order and return the merge log.

    Cities publish independently, so a snapshot may be older than another city's latest. It needs
    a `backfill` only if it is older than the latest merged snapshot of its own city.
    """
    available = SnapshotSet.of(fact_df)

    def merge_pending(history: HistorySpec) -> DataFrame:
        merged = get_merged_snapshots(warehouse.table(history.spec))
        pending = available - merged
        latest_by_city = dict(sorted(merged.pairs))
        late = pending.where(
            lambda city, quarter: quarter < latest_by_city.get(city, quarter)
        )
        backfill(warehouse, history, fact_df, late)
        for label in sorted((pending - late).quarters):
            incoming = (pending - late).where(
                lambda _, quarter, label=label: quarter == label
            )
            _merge_snapshots(warehouse, history, fact_df, incoming)
        return build_merge_log(warehouse, history, fact_df, pending)

    return union_strict(map_in_parallel(warehouse.spark, merge_pending, histories))


def build_merge_log(
    warehouse: Warehouse, history: HistorySpec, fact_df: DataFrame, merged: SnapshotSet
) -> DataFrame:
    """Return per-quarter counts of the changes that the `merged` snapshots made to a history.

    A merge records its quarter on every version it opens or closes, so a single table scan covers
    all merges, and task retries cannot inflate the counts.
    """
    opened_in, closed_in = (
        when(partition_filter(["city", name], merged.pairs), col(name))
        for name in (START, END_QUARTER_COLUMN)
    )
    history_df = warehouse.read_or_empty(history.spec)
    grouped_versions = history_df.groupBy(
        START, opened_in.alias("opened_in"), closed_in.alias("closed_in")
    )
    grouped_entities = history.snapshots(fact_df.where(merged.rows)).groupBy(
        col(QUARTER_COLUMN).alias("seen_in")
    )

    quarter = col(QUARTER_COLUMN)
    event_columns = ("seen_in", "opened_in", "closed_in")
    seen, opened, closed = (
        sum_if(col(name) == quarter, "count") for name in event_columns
    )
    return (
        union_allow_missing([grouped_versions.count(), grouped_entities.count()])
        .withColumn(
            QUARTER_COLUMN, explode(lit(sorted(merged.quarters)).cast("array<string>"))
        )
        .groupBy(lit(history.spec.name).alias("dimension"), QUARTER_COLUMN)
        .agg(
            seen.alias("snapshot_entities"),
            (opened - closed).alias("new_entities"),
            closed.alias("changed_entities"),
            opened.alias("inserted_rows"),
            sum_if(col(START) <= quarter, "count").alias("total_versions"),
        )
    )


def backfill(
    warehouse: Warehouse, history: HistorySpec, fact_df: DataFrame, late: SnapshotSet
) -> None:
    """Backfill the `late` snapshots into a history from `fact_df`, even if they now have no rows.

    Any later version in the affected cities may change, so those cities are replayed from the
    earliest late quarter. `fact_df` must contain all their merged snapshots within the retention
    window; `late` snapshots outside it are ignored. Other unmerged snapshots are left to
    `merge_new_quarters`.
    """
    oldest_quarter = warehouse.oldest_quarter()
    late = late.where(lambda _, quarter: quarter >= oldest_quarter)
    if not late:
        return
    expected = get_merged_snapshots(warehouse.table(history.spec)) | late
    start_quarter = min(late.quarters)
    required = expected.where(
        lambda city, quarter: (city,) in late.cities and quarter >= oldest_quarter
    )
    missing = required - SnapshotSet.of(fact_df.where(late.city_rows))
    if missing_merged := missing - late:
        raise IncompleteFactError(
            f"{history.spec.name} would lose the snapshots {sorted(missing_merged.pairs)}"
        )
    snapshots_df = history.snapshots(
        fact_df.where(required.rows & (col(QUARTER_COLUMN) >= start_quarter))
    )
    _apply_snapshot_changes(
        warehouse, history, scd2.replay, snapshots_df, late, expected - missing
    )


def sync_histories_from_fact(warehouse: Warehouse, changed: SnapshotSet) -> None:
    """Backfill both histories with the `changed` snapshots of the stored listing fact."""
    fact_df = warehouse.read(tables.FACT_LISTING_SNAPSHOT)
    map_in_parallel(
        warehouse.spark,
        lambda history: backfill(warehouse, history, fact_df, changed),
        HISTORIES,
    )


def compute_merge_metrics(
    warehouse: Warehouse, merged: SnapshotSet
) -> list[QualityMetric]:
    """Return both histories' `build_merge_log` metrics for the `merged` listing fact snapshots."""
    fact_df = warehouse.read(tables.FACT_LISTING_SNAPSHOT)
    log_df = union_strict(
        build_merge_log(warehouse, history, fact_df, merged) for history in HISTORIES
    )
    return [
        QualityMetric(
            entry.dimension,
            entry[QUARTER_COLUMN],
            metric,
            entry[metric],
            entry.snapshot_entities,
        )
        for entry in log_df.collect()
        for metric in MERGE_LOG_METRICS
    ]


def diff_versions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the versions that differ between two states of a history, marked ADDED or REMOVED."""
    change_type = when(col("copies_gained") > 0, "ADDED").otherwise("REMOVED")
    return row_diff(before_df, after_df).select(
        *after_df.columns, change_type.alias("change_type")
    )


def _load_history(
    warehouse: Warehouse, history: HistorySpec, fact_df: DataFrame
) -> list[QualityMetric]:
    """Rebuild one history and return its change metrics per quarter.

    A history with a clustering column is range-partitioned on it, so it needs no compaction.
    """
    spec = history.spec
    table = warehouse.table(history.spec)
    snapshots_df = history.snapshots(fact_df)
    snapshot_counts = snapshots_df.groupBy("city", QUARTER_COLUMN).count().collect()
    entity_counts = Counter()
    for _, quarter, row_count in snapshot_counts:
        entity_counts[quarter] += row_count
    versions_df = history.build(fact_df)
    if spec.cluster_by:
        num_files = entity_counts.total() // spec.rows_per_file + 1
        versions_df = versions_df.repartitionByRange(num_files, spec.cluster_by)

    observation = Observation()
    version_counts = [
        struct(*(count_if(col(c) == q) for c in (START, END_QUARTER_COLUMN)))
        for q in entity_counts
    ]
    versions_df = versions_df.observe(
        observation, F.count("*"), array(*version_counts).alias("edges")
    )
    merged = SnapshotSet(
        frozenset((city, quarter) for city, quarter, _ in snapshot_counts)
    )
    table.replace(versions_df, progress=_build_merge_metadata(merged), arranged=True)
    return [
        QualityMetric(spec.name, quarter, metric, count, entity_counts[quarter])
        for quarter, (opened, closed) in zip(entity_counts, observation.get["edges"])
        for metric, count in zip(MERGE_LOG_METRICS, (opened - closed, closed, opened))
    ]


def _merge_snapshots(
    warehouse: Warehouse,
    history: HistorySpec,
    fact_df: DataFrame,
    incoming: SnapshotSet,
) -> None:
    """Merge the `incoming` snapshots, which must all belong to the same quarter."""
    if incoming:
        merged = get_merged_snapshots(warehouse.table(history.spec)) | incoming
        snapshot_df = history.snapshots(fact_df.where(incoming.rows))
        _apply_snapshot_changes(
            warehouse, history, scd2.apply_snapshot, snapshot_df, incoming, merged
        )


def _apply_snapshot_changes(
    warehouse: Warehouse,
    history: HistorySpec,
    merge_fn: Callable[[DataFrame, DataFrame, Dimension, str], DataFrame],
    snapshots_df: DataFrame,
    changed: SnapshotSet,
    merged: SnapshotSet,
) -> None:
    """Apply `merge_fn` to the cities in `changed`, starting from the earliest changed quarter."""
    table = warehouse.table(history.spec)
    start_quarter = min(changed.quarters)
    cities = {city for city, _ in changed.pairs}
    if table.exists():
        history_df = table.unsettled(cities, start_quarter)
    else:
        history_df = warehouse.read_or_empty(history.spec)
    table.revise(
        cities,
        start_quarter,
        merge_fn(history_df, snapshots_df, history.dimension, start_quarter),
        _build_merge_metadata(merged),
    )


def _build_merge_metadata(merged: SnapshotSet) -> dict:
    return {"merged_snapshots": sorted(merged.pairs)}
