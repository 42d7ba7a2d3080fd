"""Compaction and clustering of the large gold tables.

After a rewrite, the files of a partition cover disjoint ranges of the clustering column, so Parquet
statistics let a lookup skip all but one of them. The same statistics later show that the partition
needs no further rewrite, so checking a compacted table costs one footer read per file.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from quarterhouse.functions.measures import total, sum_if
from quarterhouse.operators.day_blocks import (
    BLOCK_COLUMN,
    days_per_row,
    pack,
    unpack_sorted,
)
from quarterhouse.operators.diff import daily_diff, row_diff
from quarterhouse.operators.slices import partition_filter
from quarterhouse.operators.unions import union_allow_missing
from quarterhouse.plans.buckets import outdated_copies
from quarterhouse.plans.tables import CLUSTERED_SPECS, SNAPSHOT_KEY, TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import (
    SORTED_WRITE_SETTINGS,
    map_in_parallel,
    materialize,
    with_settings,
)
from quarterhouse.sources.footers import read_footers, sort_for_write
from quarterhouse.sources.history_table import CITY, MIXED, PART
from quarterhouse.sources.local import create_local_df
from quarterhouse.sources.table import Table

# A file is small below this fraction of the target row count. Range partitioning can leave one
# small file at each end of a partition.
SMALL_FILE_RATIO = 0.25
MAX_SMALL_FILES = 2

PARTITION_KEY = ("table_name", *SNAPSHOT_KEY)
COMPACTION_METRICS = (
    "row_count",
    "distinct_keys",
    "null_key_rows",
    "changed_rows",
    "overlapping_files",
    "files_before",
    "files_after",
)

_FILE = "_metadata.file_path"
_ROW = "_metadata.row_index"


def compact_gold(
    warehouse: Warehouse, specs: Iterable[TableSpec] = CLUSTERED_SPECS
) -> None:
    map_in_parallel(warehouse.spark, lambda spec: compact(warehouse, spec), specs)


def compact(
    warehouse: Warehouse,
    spec: TableSpec,
    *,
    partitions: Column | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Rewrite only the partitions whose files are small, unsorted or overlapping.

    Rows are split into equal-sized ranges. The range columns include the table key, so even a
    skewed value is spread over many tasks. Readers see the old files until all new ones are written.
    After a refresh, pass a predicate on the partition columns as `partitions` to limit the check.
    """
    table = warehouse.table(spec)
    rows_per_file = rows_per_file or spec.rows_per_file
    if (rows := table.read()).isLocal():  # The table has no files.
        return
    row_counts = _find_partitions_to_compact(spec, table, partitions, rows_per_file)
    if not any(row_counts.values()):
        return

    write_fn = table.replace_partitions if spec.partition_by else table.replace
    cluster_fn = _cluster_calendar_days if spec.packed_on else in_files
    target_spec = replace(spec, rows_per_file=rows_per_file)
    write_fn(
        cluster_fn(
            target_spec, _filter_partitions(spec, rows, row_counts), row_counts.values()
        ),
        arranged=True,
    )


def in_files(
    spec: TableSpec, rows: DataFrame, row_counts: Collection[int]
) -> DataFrame:
    """Cluster `rows` for the table's target file size, given the per-partition `row_counts`.

    If there are several partitions and each fits in one file, extra tasks create no extra files,
    so the work is spread across all cores. Otherwise this uses `cluster_by_range`.
    """
    num_ranges = max(1, math.ceil(sum(row_counts) / spec.rows_per_file))
    if len(row_counts) < 2 or max(row_counts) > spec.rows_per_file:
        return cluster_by_range(spec, rows, num_ranges)
    num_tasks = max(num_ranges, rows.sparkSession.sparkContext.defaultParallelism)
    repartitioned_df = rows.repartitionByRange(num_tasks, *spec.partition_by)
    return sort_for_write(
        repartitioned_df, spec.partition_by, spec.cluster_by, *spec.key
    )


def cluster_by_range(spec: TableSpec, rows: DataFrame, ranges: int) -> DataFrame:
    """Range-partition `rows` into `ranges` equal-sized partitions and sort them for writing."""
    range_columns = dict.fromkeys([*spec.partition_by, spec.cluster_by, *spec.key])
    repartitioned_df = rows.repartitionByRange(ranges, *range_columns)
    return sort_for_write(
        repartitioned_df, spec.partition_by, spec.cluster_by, *spec.key
    )


def replace_clustered(table: Table, rows: DataFrame) -> None:
    """Overwrite a table with already clustered rows and mark the new version as clustered."""
    table.replace(
        rows, progress={"clustered_version": table.version() + 1}, arranged=True
    )


def was_written_clustered(table: Table) -> bool:
    """Return whether the table's latest version was written by `replace_clustered`."""
    return table.progress().get("clustered_version") == table.version()


def compact_merged_versions(warehouse: Warehouse, spec: TableSpec) -> None:
    """Compact only the `HistoryTable` partitions that were written by merges."""
    physical_spec = replace(spec, partition_by=(PART, CITY), keeps_closed_apart=False)
    compact(warehouse, physical_spec, partitions=col(PART) != MIXED)


def describe_file_layout(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return each partition's row count, file count, key range and `is_tidy` flag from footers alone.

    `is_tidy` is null when the writer recorded no sort order, since checking it would need a scan.
    """
    footers_df = _read_footer_stats(spec, warehouse.table(spec))
    layout_df = _evaluate_partition_layout(
        footers_df, spec.partition_by, spec.rows_per_file
    )
    key_bounds = [
        col(bound).cast("string").alias(f"{bound}_key")
        for bound in ("least", "greatest")
    ]
    return _select_with_partition_key(
        spec,
        layout_df,
        "row_count",
        *key_bounds,
        "overlapping_files",
        "is_tidy",
        "files",
    )


def superseded_folders(warehouse: Warehouse) -> DataFrame:
    """List the folders that warehouse tables no longer reference, for use by a retention policy."""
    folders_per_table = map_in_parallel(
        warehouse.spark, Table.superseded_folders, warehouse.tables()
    )
    folders = [
        (folder,)
        for paths in (*folders_per_table, outdated_copies(warehouse))
        for folder in paths
    ]
    return create_local_df(warehouse.spark, folders, "folder string")


def build_compaction_report(
    spec: TableSpec, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return the `COMPACTION_METRICS` per partition, comparing a table before and after `compact`."""
    old_files_df = _select_with_partition_key(spec, before_df, _FILE).distinct()
    row_positions_df = _select_with_partition_key(
        spec, after_df, _FILE, _ROW, spec.cluster_by
    )
    new_files_df = materialize(
        _compute_file_stats(row_positions_df, PARTITION_KEY, spec.cluster_by)
    )
    date_column = spec.packed_on
    diff_df = (
        daily_diff(before_df, after_df, date_column)
        if date_column
        else row_diff(before_df, after_df)
    )
    keys_df = _select_with_partition_key(
        spec, after_df, col(spec.cluster_by).alias("key")
    )
    metrics_df = union_allow_missing(
        [
            old_files_df.select(*PARTITION_KEY, lit(1).alias("files_before")),
            _with_overlaps(new_files_df, PARTITION_KEY).withColumn(
                "files_after", lit(1)
            ),
            keys_df.groupBy(*PARTITION_KEY).agg(
                count_distinct("key").alias("distinct_keys")
            ),
            _select_with_partition_key(
                spec, diff_df, F.abs("copies_gained").alias("changed_rows")
            ),
        ]
    )
    return metrics_df.groupBy(*PARTITION_KEY).agg(
        *(total(name).alias(name) for name in COMPACTION_METRICS)
    )


def _cluster_calendar_days(
    spec: TableSpec, rows: DataFrame, row_counts: Collection[int]
) -> DataFrame:
    """Like `in_files`, but shuffle and sort packed day blocks, unless that would drop duplicates."""
    blocks_df = materialize(pack(rows, spec.packed_on, count_as="row_count"))
    if not blocks_df.where(col("row_count") > days_per_row(blocks_df)).isEmpty():
        return in_files(spec, rows, row_counts)
    block_key = tuple(
        BLOCK_COLUMN if name == spec.packed_on else name for name in spec.key
    )
    sorted_df = in_files(
        replace(spec, key=block_key),
        with_settings(blocks_df, SORTED_WRITE_SETTINGS),
        row_counts,
    )
    days_df = unpack_sorted(sorted_df, spec.packed_on, numbered=True)
    return sort_for_write(
        days_df.select(*rows.columns), spec.partition_by, spec.cluster_by
    )


def _find_partitions_to_compact(
    spec: TableSpec, table: Table, partitions: Column | None, rows_per_file: int
) -> dict[tuple, int]:
    """Return the row count of each partition that needs compaction.

    The clustering column is scanned only in partitions whose footer statistics are inconclusive.
    """

    def collect_layouts(files_df: DataFrame) -> dict[tuple, Row]:
        layout_rows = _evaluate_partition_layout(
            files_df, spec.partition_by, rows_per_file
        ).collect()
        return {layout[: len(spec.partition_by)]: layout for layout in layout_rows}

    layouts = collect_layouts(_read_footer_stats(spec, table, partitions))
    if partitions_to_scan := [
        partition for partition, layout in layouts.items() if layout.is_tidy is None
    ]:
        rows = _filter_partitions(spec, table.read(), partitions_to_scan).select(
            "*", _FILE, _ROW
        )
        layouts |= collect_layouts(
            _compute_file_stats(rows, spec.partition_by, spec.cluster_by)
        )
    return {
        partition: layout.row_count
        for partition, layout in layouts.items()
        if layout.is_tidy is False
    }


def _read_footer_stats(
    spec: TableSpec, table: Table, partitions: Column | None = None
) -> DataFrame:
    files_df = table.files() if partitions is None else table.files().where(partitions)
    footers_df = read_footers(files_df, table.read().schema[spec.cluster_by])
    return footers_df.where(~col("row_count").eqNullSafe(0))


def _evaluate_partition_layout(
    files_df: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Aggregate file stats by partition. `is_tidy` is true if no rewrite is needed, null if unknown."""
    file_count = count("*")
    overlap_count = total("overlapping_files")
    small_file_count = count_if(col("row_count") < SMALL_FILE_RATIO * rows_per_file)
    is_sorted = when(count("is_sorted") == file_count, bool_and("is_sorted"))
    is_compacted = (
        is_sorted & (overlap_count == 0) & (small_file_count <= MAX_SMALL_FILES)
    )
    aggregations = {
        "row_count": F.sum("row_count"),
        "least": F.min("least"),
        "greatest": F.max("greatest"),
        "overlapping_files": overlap_count,
        "is_tidy": when(count("row_count") == file_count, is_compacted),
        "files": file_count,
    }
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        _with_overlaps(files_df, partition_by)
        .groupBy(*partition_by)
        .agg(*agg_exprs)
        .where(col("files") > 0)
    )


def _filter_partitions(
    spec: TableSpec, rows: DataFrame, partitions: Iterable[tuple]
) -> DataFrame:
    return (
        rows.where(partition_filter(spec.partition_by, partitions))
        if spec.partition_by
        else rows
    )


def _select_with_partition_key(
    spec: TableSpec, rows: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select `PARTITION_KEY` and `columns`; snapshot keys the table is not partitioned by are null."""
    null_string = lit(None).cast("string")
    partition_columns = [
        col(c) if c in spec.partition_by else null_string.alias(c) for c in SNAPSHOT_KEY
    ]
    return rows.select(lit(spec.name).alias("table_name"), *partition_columns, *columns)


def _compute_file_stats(
    rows: DataFrame, partition_by: Sequence[str], key: str
) -> DataFrame:
    """Return each file's row count, null key count, key range and whether it is sorted by `key`."""
    key_stats_df = rows.groupBy(*partition_by, "file_path", col(key).alias("key")).agg(
        count("*").alias("row_count"),
        F.min("row_index").alias("first_row"),
        F.max("row_index").alias("last_row"),
    )
    file_window = Window.partitionBy(*partition_by, "file_path").orderBy("key")
    in_order = lag("last_row", default=-1).over(file_window) < col("first_row")
    return (
        key_stats_df.withColumn("in_order", in_order)
        .groupBy(*partition_by, "file_path")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_if(isnull("key"), "row_count").alias("null_key_rows"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
            bool_and("in_order").alias("is_sorted"),
        )
    )


def _with_overlaps(files_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add `overlapping_files`: the number of earlier files whose key range overlaps this file's.

    Uses a sweep line over the keys: a range overlaps every range still open where it starts. At
    equal keys, ends sort before starts, since files that only share a boundary do not overlap.
    """
    min_key = col("least")
    max_key = col("greatest")
    start_step = coalesce((min_key < max_key).cast("int"), lit(0))
    events = array(
        struct(min_key.alias("at"), start_step.alias("step")),
        when(min_key < max_key, struct(max_key.alias("at"), lit(-1).alias("step"))),
    )
    sweep_window = Window.partitionBy(*partition_by).orderBy("at", "step")
    open_ranges = F.sum("step").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    events_df = files_df.select("*", inline(events)).withColumn(
        "overlapping_files", open_ranges
    )
    return events_df.where(col("step") >= 0).drop("at", "step")
