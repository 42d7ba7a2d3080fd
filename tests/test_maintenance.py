"""Tests for file compaction and the compaction report."""

import itertools
import random
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, input_file_name, lit

from quarterhouse.jobs.maintenance import (
    cluster_by_range,
    compact,
    build_compaction_report,
    describe_file_layout,
    replace_clustered,
    was_written_clustered,
)
from quarterhouse.jobs.queries import gold_compact_and_cluster
from quarterhouse.plans.tables import TableSpec
from quarterhouse.sources.footers import read_footers
from quarterhouse.sources.local import create_local_df
from tests.compare import assert_tables_equal, run_reference_sql, sorted_rows

SPEC = TableSpec(
    "gold", "sample", key=("id",), partition_by=("city",), cluster_by="lookup"
)


def store_files(warehouse, *batches):
    """Append one file per batch of (id, lookup, city) rows and return the table's DataFrame."""
    table = warehouse.table(SPEC)
    for rows in batches:
        df = create_local_df(warehouse.spark, rows, "id int, lookup int, city string")
        table.append(df.coalesce(1), arranged=True)
    return table.read()


@pytest.fixture
def scattered(warehouse):
    """Return a table fragmented across eight files, with a skewed clustering key.

    About half of the large city's rows share one lookup value, and some values are null.
    """
    rng = random.Random(3)
    lookups = [None, *range(20), *[7] * 20]
    rows = [
        (id, rng.choice(lookups), "small" if id < 40 else "large")
        for id in range(1_200)
    ]
    return store_files(warehouse, *(rows[offset::4] for offset in range(4)))


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_compaction_preserves_gold_rows(request, spark, data):
    data_dir = request.getfixturevalue(data)
    report_df = gold_compact_and_cluster(spark, data_dir).drop(
        "files_before", "files_after"
    )
    assert_tables_equal(report_df, run_reference_sql(data_dir, "clustered_partitions"))


def test_small_partitions_are_compacted_into_one_file_each(warehouse, scattered):
    compact(warehouse, SPEC)
    report_df = build_compaction_report(SPEC, scattered, warehouse.read(SPEC))
    assert (
        sorted_rows(report_df.select("files_before", "files_after", "changed_rows"))
        == [(4, 1, 0)] * 2
    )


def test_hot_key_is_split_across_non_overlapping_files(warehouse, scattered):
    compact(warehouse, SPEC, rows_per_file=100)
    after_df = warehouse.read(SPEC)
    assert_tables_equal(after_df, scattered)
    assert (
        after_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0] < 200
    )
    report_df = build_compaction_report(SPEC, scattered, after_df)
    assert (
        sorted_rows(report_df.select("overlapping_files", "changed_rows"))
        == [(0, 0)] * 2
    )


@pytest.mark.parametrize("rows_per_file", [100, None])
def test_compaction_is_idempotent(warehouse, scattered, rows_per_file):
    compact(warehouse, SPEC, rows_per_file=rows_per_file)
    files = sorted(warehouse.read(SPEC).inputFiles())
    compact(warehouse, SPEC, rows_per_file=rows_per_file)
    assert sorted(warehouse.read(SPEC).inputFiles()) == files


def test_only_small_unsorted_or_overlapping_files_are_rewritten(warehouse):
    lookups = {
        "tidy": [[None, 1, 2], [2, 3]],
        "small": [[1], [2], [3]],
        "unsorted": [[1, 2, 1]],
        "overlapping": [[1, 3], [2, 4]],
    }
    batches = [
        [(0, key, city) for key in keys]
        for city, key_lists in lookups.items()
        for keys in key_lists
    ]
    old_files = set(store_files(warehouse, *batches).inputFiles())
    compact(warehouse, SPEC)
    assert old_files & set(warehouse.read(SPEC).inputFiles()) == {
        f for f in old_files if "=tidy" in f
    }


@pytest.mark.parametrize("open_files", [0, 32])
def test_files_are_sorted_when_one_task_writes_many_partitions(
    spark, warehouse, setting, open_files
):
    setting("spark.sql.maxConcurrentOutputFileWriters", open_files)
    setting("spark.sql.shuffle.partitions", 1)
    df = spark.range(2_000).selectExpr(
        "id", "hash(id) AS lookup", "string(id % 40) AS city"
    )
    warehouse.store(SPEC, df)
    compact(warehouse, SPEC)
    files = warehouse.read(SPEC).inputFiles()
    assert len(files) == 40
    for file in files:
        lookups = pq.ParquetFile(urlparse(file).path).read()["lookup"].to_pylist()
        assert lookups == sorted(lookups)


def test_only_partitions_matching_the_filter_are_rewritten(warehouse, scattered):
    compact(warehouse, SPEC, partitions=col("city") == "small")
    report_df = build_compaction_report(SPEC, scattered, warehouse.read(SPEC))
    expected = [("large", 4, 0), ("small", 1, 0)]
    assert (
        sorted_rows(report_df.select("city", "files_after", "changed_rows")) == expected
    )


def test_partition_filter_rejects_non_partition_columns(warehouse, scattered):
    with pytest.raises(AnalysisException, match="lookup"):
        compact(warehouse, SPEC, partitions=col("lookup") == 7)


def test_interrupted_compaction_keeps_the_original_files_active(
    warehouse, scattered, stop_writes
):
    with stop_writes(warehouse.table(SPEC)):
        compact(warehouse, SPEC)
    assert sorted(warehouse.read(SPEC).inputFiles()) == sorted(scattered.inputFiles())


def test_report_counts_overlapping_file_pairs(warehouse):
    ranges = [(1, 5), (1, 5), (5, 9), (5, 5), (5, 5), (3, 3), (0, 9), (9, 12)]
    batches = [
        [(0, value, "alba") for value in bounds] for bounds in [*ranges, (None,)]
    ]
    df = store_files(warehouse, *batches)
    expected = sum(
        a[0] < b[1] and b[0] < a[1] for a, b in itertools.combinations(ranges, 2)
    )
    assert build_compaction_report(SPEC, df, df).first().overlapping_files == expected


def test_report_detects_missing_and_modified_rows(warehouse):
    unchanged_rows = [(1, 1, "lost"), (3, 3, "same")]
    before_df = store_files(
        warehouse, [*unchanged_rows, (1, None, "moved"), (2, 2, "lost")]
    )
    rows = [*unchanged_rows, (None, 1, "moved")]
    after_df = warehouse.store(
        SPEC, create_local_df(warehouse.spark, rows, before_df.schema)
    )
    changes_df = build_compaction_report(SPEC, before_df, after_df).select(
        "city", "changed_rows"
    )
    assert sorted_rows(changes_df) == [("lost", 1), ("moved", 2), ("same", 0)]


def test_compacted_partitions_are_detected_without_scanning_rows(warehouse, scattered):
    compact(warehouse, SPEC, rows_per_file=100)
    table = warehouse.table(SPEC)
    version = table.version()
    # Zero out everything before each Parquet footer so that any row scan would fail.
    for file in Path(table.path).rglob("*.parquet"):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])

    compact(warehouse, SPEC, rows_per_file=100)

    assert table.version() == version
    layout_df = describe_file_layout(warehouse, replace(SPEC, rows_per_file=100))
    assert sorted_rows(layout_df.select("city", "row_count", "is_tidy")) == [
        ("large", 1_160, True),
        ("small", 40, True),
    ]


def test_file_layout_reports_footer_statistics_and_null_for_unknowns(warehouse):
    lookups = {
        "a/b 50%": [[None, 3, 1]],
        "nulls": [[None]],
        "overlapping": [[1, 3], [2, 4]],
    }
    batches = [
        [(0, key, city) for key in keys]
        for city, key_lists in lookups.items()
        for keys in key_lists
    ]
    store_files(warehouse, *batches)
    assert sorted_rows(
        describe_file_layout(warehouse, SPEC).drop("table_name", "quarter_label")
    ) == [
        ("a/b 50%", 3, "1", "3", 0, None, 1),
        ("nulls", 1, None, None, 0, None, 1),
        ("overlapping", 4, "1", "4", 1, False, 2),
    ]


def test_rewritten_rows_are_not_assumed_to_be_sorted(warehouse, scattered):
    compact(warehouse, SPEC)
    warehouse.store(
        SPEC, warehouse.read(SPEC).coalesce(1).sortWithinPartitions("city", "id")
    )
    assert sorted_rows(describe_file_layout(warehouse, SPEC).select("is_tidy")) == [
        (None,),
        (None,),
    ]


def test_compaction_scans_rows_when_arrow_cannot_access_files(
    warehouse, scattered, monkeypatch
):
    def read_inaccessible_footers(files, key):
        return read_footers(
            files.withColumn("path", concat(lit("other-"), "path")), key
        )

    monkeypatch.setattr(
        "quarterhouse.jobs.maintenance.read_footers", read_inaccessible_footers
    )
    assert (
        sorted_rows(describe_file_layout(warehouse, SPEC).select("row_count", "files"))
        == [(None, 4)] * 2
    )
    compact(warehouse, SPEC)
    version = warehouse.table(SPEC).version()
    compact(warehouse, SPEC)
    assert (
        len(warehouse.read(SPEC).inputFiles()),
        warehouse.table(SPEC).version(),
    ) == (2, version)


def test_clustered_status_is_invalidated_by_the_next_write(warehouse, scattered):
    table = warehouse.table(SPEC)
    replace_clustered(table, cluster_by_range(SPEC, scattered, ranges=2))
    assert was_written_clustered(table)
    assert sorted_rows(describe_file_layout(warehouse, SPEC).select("is_tidy")) == [
        (True,),
        (True,),
    ]
    store_files(warehouse, [(0, 5, "large")])
    assert not was_written_clustered(table)
