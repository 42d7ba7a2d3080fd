"""Tests that SCD2 merges do not rewrite files holding previously closed versions."""

from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from quarterhouse.jobs import histories, maintenance
from quarterhouse.jobs.histories import HISTORIES, LISTING_HISTORY
from quarterhouse.operators.scd2 import END_QUARTER_COLUMN, not_closed_before
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.tables import DIM_LISTING
from quarterhouse.session import materialize
from tests.compare import assert_tables_equal, assert_stored_matches_sql, sorted_rows


@pytest.fixture(scope="module")
def fact(odd):
    return materialize(odd.fact_listing_snapshot)


@pytest.fixture
def written(warehouse):
    """Return a function that collects the end quarters in each file written since its last call."""
    seen_files = set()

    def collect_end_quarters() -> set[frozenset]:
        new_files = (
            set(Path(warehouse.table(DIM_LISTING).path).rglob("*.parquet")) - seen_files
        )
        seen_files.update(new_files)
        return {
            frozenset(pq.ParquetFile(file).read()[END_QUARTER_COLUMN].to_pylist())
            for file in new_files
        }

    return collect_end_quarters


def singleton_sets(*end_quarters: str | None) -> set[frozenset]:
    return {frozenset([quarter]) for quarter in end_quarters}


def test_merge_writes_only_open_and_newly_closed_versions(
    fact, odd_dir, warehouse, written
):
    histories.merge_quarter(warehouse, LISTING_HISTORY, fact, "2025-Q1")
    assert written() == singleton_sets(None)
    for quarter in ("2025-Q2", "2025-Q3", "2026-Q1", "2026-Q1"):
        histories.merge_quarter(warehouse, LISTING_HISTORY, fact, quarter)
        assert written() == singleton_sets(None, quarter)
    assert_stored_matches_sql(warehouse, odd_dir, DIM_LISTING)

    superseded_folders = warehouse.table(DIM_LISTING).superseded_folders()
    superseded_files = (
        file
        for folder in superseded_folders
        for file in Path(folder).rglob("*.parquet")
    )
    assert {file.parents[1].name for file in superseded_files} == {
        "closed_in=2026-Q1",
        "closed_in=none",
    }


@pytest.mark.parametrize("history", HISTORIES, ids=lambda history: history.spec.name)
def test_merge_does_not_rewrite_other_city_partitions(
    fact, odd_dir, warehouse, history
):
    is_new = (col("city") == "são brás") & (col("quarter_label") == "2025-Q3")
    before = set(
        histories.rebuild_history(warehouse, history, fact.where(~is_new)).inputFiles()
    )
    histories.merge_new_quarters(warehouse, fact, [history])

    after = set(warehouse.read(history.spec).inputFiles())
    assert before < after and all(
        "são brás" in unquote(file) for file in after - before
    )
    assert_stored_matches_sql(warehouse, odd_dir, history.spec)


def test_merge_after_full_compaction_does_not_rewrite_closed_versions(
    fact, odd_dir, warehouse, written
):
    histories.merge_new_quarters(
        warehouse, fact.where("quarter_label < '2025-Q3'"), [LISTING_HISTORY]
    )
    before = warehouse.read(DIM_LISTING)
    written()
    maintenance.compact(warehouse, DIM_LISTING)
    assert written() == {frozenset([None, "2025-Q2"])}
    assert_tables_equal(warehouse.read(DIM_LISTING), before)

    histories.merge_new_quarters(warehouse, fact, [LISTING_HISTORY])
    assert written() == singleton_sets(None, "2025-Q3", "2026-Q1")
    assert_stored_matches_sql(warehouse, odd_dir, DIM_LISTING)

    maintenance.compact(warehouse, DIM_LISTING)
    assert_stored_matches_sql(warehouse, odd_dir, DIM_LISTING)
    layout = maintenance.describe_file_layout(warehouse, DIM_LISTING).first()
    assert (layout.row_count, layout.is_tidy) == (
        warehouse.read(DIM_LISTING).count(),
        True,
    )


@pytest.mark.parametrize("start", ["rebuilt", "merged"])
def test_backfill_reopens_versions_closed_in_corrected_quarter(
    fact, odd_dir, warehouse, written, start
):
    is_corrected = (col("city") == "alba") & (col("quarter_label") == "2025-Q3")
    incorrect_fact = fact.withColumn(
        "bedrooms", when(is_corrected, 99).otherwise(col("bedrooms"))
    )
    if start == "rebuilt":
        histories.rebuild_history(warehouse, LISTING_HISTORY, incorrect_fact)
    else:
        histories.merge_new_quarters(warehouse, incorrect_fact, [LISTING_HISTORY])
    written()

    histories.backfill(
        warehouse, LISTING_HISTORY, fact, SnapshotSet.of(fact.where(is_corrected))
    )

    assert written() == singleton_sets(None, "2025-Q3", "2026-Q1")
    assert_stored_matches_sql(warehouse, odd_dir, DIM_LISTING)


def test_merge_does_not_read_files_of_previously_closed_versions(fact, warehouse):
    table = warehouse.table(DIM_LISTING)
    cities = {"alba", "são brás"}

    def filter_merge_candidates(versions, quarter: str):
        return versions.where(col("city").isin(cities) & not_closed_before(quarter))

    histories.rebuild_history(
        warehouse, LISTING_HISTORY, fact.where("quarter_label < '2025-Q3'")
    )
    histories.merge_quarter(warehouse, LISTING_HISTORY, fact, "2025-Q3")
    for since in ("2025-Q1", "2025-Q3", "2026-Q1"):
        assert_tables_equal(
            table.unsettled(cities, since), filter_merge_candidates(table.read(), since)
        )

    for file in Path(table.path).rglob("*.parquet"):
        if file.parents[1].name != "closed_in=none":
            file.write_bytes(b"corrupted on purpose")
    histories.merge_quarter(warehouse, LISTING_HISTORY, fact, "2026-Q1")
    assert_tables_equal(
        table.unsettled(cities, "2026-Q1"),
        filter_merge_candidates(LISTING_HISTORY.build(fact), "2026-Q1"),
    )


def test_routine_compaction_keeps_open_and_closed_versions_separate(
    fact, odd_dir, warehouse, written, setting
):
    histories.rebuild_history(
        warehouse, LISTING_HISTORY, fact.where("quarter_label < '2025-Q3'")
    )
    for quarter in ("2025-Q3", "2026-Q1"):
        setting("spark.sql.files.maxRecordsPerFile", 2)
        histories.merge_quarter(warehouse, LISTING_HISTORY, fact, quarter)
        written()
        setting("spark.sql.files.maxRecordsPerFile", 0)
        maintenance.compact_merged_versions(warehouse, DIM_LISTING)
        assert written() == singleton_sets(None, quarter)
    assert_stored_matches_sql(warehouse, odd_dir, DIM_LISTING)

    for file in Path(warehouse.table(DIM_LISTING).path).rglob("*.parquet"):
        listing_ids = [
            listing_id or ""
            for listing_id in pq.ParquetFile(file).read()["listing_id"].to_pylist()
        ]
        assert listing_ids == sorted(listing_ids)


def test_merging_empty_quarter_is_noop(fact, warehouse):
    before = sorted_rows(histories.rebuild_history(warehouse, LISTING_HISTORY, fact))
    histories.merge_quarter(warehouse, LISTING_HISTORY, fact, "2030-Q1")
    assert sorted_rows(warehouse.read(DIM_LISTING)) == before
