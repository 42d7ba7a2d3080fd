"""What keeps a task's memory, and the shuffles, small while the calendar grows."""

import math
import re
from dataclasses import replace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from quarterhouse.jobs import clean, histories, queries, star
from quarterhouse.jobs.maintenance import compact, build_compaction_report
from quarterhouse.plans import tables
from quarterhouse.plans.buckets import bucket_facts, bucketed_facts
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.reports.queries import availability_stretches
from quarterhouse.sources.local import create_local_df
from quarterhouse.sources.table import Table
from tests.compare import (
    assert_tables_equal,
    assert_stored_matches_sql,
    run_reference_sql,
    sorted_rows,
)
from tests.made_up import LATE_INGESTED_AT, listing_row, calendar_row, write_extracts

FACT = tables.FACT_CALENDAR_AVAILABILITY
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def untuned(spark, tmp_path) -> Warehouse:
    """A warehouse in a session that has none of the workload's settings."""
    return Warehouse(spark.newSession(), str(tmp_path / "warehouse"))


@pytest.fixture
def written(monkeypatch):
    """The frames that were written to a table since the last such question."""
    write, writes = Table._write, []

    def note(table, rows, arranged):
        writes.append((table.path, rows))
        return write(table, rows, arranged)

    def frames(spec):
        found = [rows for path, rows in writes if path.endswith(spec.name)]
        writes.clear()
        return found

    monkeypatch.setattr(Table, "_write", note)
    return frames


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def sorts_days(rows) -> bool:
    """Whether a write by snapshot would sort single days."""
    if rows.sparkSession.conf.get(MAX_WRITERS_CONF) == "0":
        rows = rows.sortWithinPartitions(*tables.SNAPSHOT_KEY)
    return "Sort [" in re.split("Generate|NestedLoopJoin", get_executed_plan(rows))[0]


def assert_files_are_sorted(rows):
    for file in rows.inputFiles():
        ids = pq.ParquetFile(urlparse(file).path).read()["listing_id"].to_pylist()
        assert ids == sorted(ids, key=lambda id: id or "")


def write_calendar_fact(warehouse, days):
    """Store (listing_id, date_key, available) rows as the calendar fact."""
    rows = [(*day, True, 1, None, False, "alba", "2025-Q1") for day in days]
    return warehouse.store(FACT, create_local_df(warehouse.spark, rows, FACT.schema))


@pytest.mark.parametrize("copies", [0, 2])
def test_compaction_moves_blocks_unless_they_would_lose_a_copy(
    untuned, written, copies
):
    keys = [None, -(2**31), -1, 2**31 - 1, *range(20250301, 20250332)]
    days = [
        (id, key, n % 3 == 0) for n, key in enumerate(keys) for id in ("2", None, "1")
    ]
    before = write_calendar_fact(untuned, days + days[:15] * copies)
    compact(untuned, FACT)
    assert sorts_days(written(FACT)[-1]) == bool(copies)
    assert_tables_equal(untuned.read(FACT), before)
    assert_files_are_sorted(untuned.read(FACT))


def test_the_report_compares_single_days_only_where_blocks_leave_doubt(untuned):
    first, second, undated = (("1", key, True) for key in (20250301, 20250302, None))
    same = write_calendar_fact(untuned, [first, second, undated])
    assert "copies_gained" not in get_executed_plan(
        build_compaction_report(FACT, same, same)
    )

    before = write_calendar_fact(
        untuned, [first, first, second, undated, (None, 1, None), ("2", 1, True)]
    )
    after = write_calendar_fact(
        untuned, [first, second, second, (None, 1, False), ("2", 1, True)]
    )
    assert build_compaction_report(FACT, before, after).first().changed_rows == 5


def test_more_days_are_collapsed_by_more_tasks(spark, odd, odd_dir, monkeypatch):
    share = math.ceil(
        odd.bronze_calendar.count() / (3 * spark.sparkContext.defaultParallelism)
    )
    monkeypatch.setattr("quarterhouse.session.ROWS_PER_TASK", share)
    stretches = availability_stretches(spark, odd_dir)
    assert stretches.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert_tables_equal(stretches, run_reference_sql(odd_dir, "availability_stretches"))


@pytest.fixture
def delivered(untuned, tmp_path_factory):
    """Extracts with nine nights of each of some listings."""

    def extracts(*ids, quarter="2025-Q1", **values) -> Layers:
        nights = [
            calendar_row(id, f"2025-03-0{n}", quarter, **values)
            for n in range(1, 10)
            for id in ids
        ]
        listings = [listing_row(id, quarter) for id in ids]
        folder = write_extracts(tmp_path_factory.mktemp("extracts"), listings, nights)
        return Layers(untuned.spark, folder)

    return extracts


def test_silver_is_written_without_sorting_its_days(untuned, delivered, written):
    stored = clean.build_silver_calendar(
        untuned, delivered("2", None, "1").bronze_calendar
    )
    [rows] = written(tables.SILVER_CALENDAR)
    assert not sorts_days(rows) and stored.count() == 27
    assert_files_are_sorted(stored)


def test_a_merge_sorts_neither_the_settled_nor_the_copied_days(
    untuned, delivered, written
):
    clean.build_silver_calendar(untuned, delivered(*"123").bronze_calendar)
    late = delivered("2", available="f", _ingested_at=LATE_INGESTED_AT)
    clean.merge_silver_calendar(untuned, late.bronze_calendar)
    assert not any(map(sorts_days, written(tables.SILVER_CALENDAR)))
    table = untuned.table(tables.SILVER_CALENDAR)
    assert table.version() == 2
    assert sorted_rows(table.read().groupBy("available").count()) == [
        (False, 9),
        (True, 18),
    ]


def test_more_days_go_into_more_buckets(spark, untuned, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    listings = tables.FACT_LISTING_SNAPSHOT
    days = write_calendar_fact(
        untuned, [(str(id), 20250301, True) for id in range(100 * cores)]
    )
    untuned.store(listings, untuned.read_or_empty(listings))
    monkeypatch.setattr("quarterhouse.session.ROWS_PER_TASK", 50)
    bucket_facts(untuned)
    copy, _ = bucketed_facts(untuned)
    assert len(copy.inputFiles()) == 2 * cores
    assert_tables_equal(copy, days)


def test_small_partitions_are_compacted_side_by_side_into_one_file_each(
    untuned, written
):
    spec = replace(
        tables.FACT_LISTING_SNAPSHOT, key=("id",), cluster_by="lookup", columns={}
    )
    rows = untuned.spark.range(400).selectExpr(
        "id", "hash(id) AS lookup", "string(id % 4) AS city"
    )
    before = untuned.store(spec, rows)
    compact(untuned, spec)
    assert written(spec)[-1].rdd.getNumPartitions() > 1
    assert len(untuned.read(spec).inputFiles()) == 4
    assert_tables_equal(untuned.read(spec), before)


def test_versions_are_found_before_they_are_gathered_into_files(
    odd, odd_dir, warehouse, written
):
    warehouse.store(tables.FACT_LISTING_SNAPSHOT, odd.fact_listing_snapshot)
    histories.load_histories(warehouse)
    [versions] = written(tables.DIM_LISTING)
    assert "Aggregate" not in get_executed_plan(versions).partition("Exchange")[0]
    assert_stored_matches_sql(warehouse, odd_dir, tables.DIM_LISTING)


@pytest.mark.parametrize("crowd_rows", [17, 18])
@pytest.mark.parametrize(
    "store", [clean.build_silver_calendar, clean.merge_silver_calendar]
)
def test_rivals_are_salted_only_if_a_listing_is_crowded(
    untuned, delivered, written, monkeypatch, store, crowd_rows
):
    for module in ("operators.day_blocks", "jobs.clean"):
        monkeypatch.setattr(f"quarterhouse.{module}.CROWD_ROWS", crowd_rows)
    late = delivered(None, available="f", _ingested_at=LATE_INGESTED_AT).bronze_calendar
    store(untuned, delivered(None, "1").bronze_calendar.union(late))
    is_salted = any(
        "salt#" in get_executed_plan(rows) for rows in written(tables.SILVER_CALENDAR)
    )
    assert is_salted == (crowd_rows < 18)
    days = (
        untuned.read(tables.SILVER_CALENDAR).groupBy("listing_id", "available").count()
    )
    assert sorted_rows(days) == [("1", True, 9), (None, False, 9)]


def test_the_cities_of_the_listing_fact_are_written_side_by_side(
    odd_dir, warehouse, written
):
    queries.gold_star_schema(warehouse.spark, odd_dir, warehouse.path)
    [fact] = written(tables.FACT_LISTING_SNAPSHOT)
    assert fact.rdd.getNumPartitions() > 1
    table = warehouse.table(tables.FACT_LISTING_SNAPSHOT)
    assert len(table.read().inputFiles()) == len(table.partitions())


def test_a_new_snapshot_leaves_the_room_for_keys_to_corrections(
    untuned, delivered, written
):
    clean.build_silver_calendar(untuned, delivered(*"123456").bronze_calendar)
    late = delivered(*"12", _ingested_at=LATE_INGESTED_AT).bronze_calendar
    new = delivered("1", quarter="2025-Q2").bronze_calendar
    clean.merge_silver_calendar(untuned, late.union(new), key_bytes=200)
    _, *merged = written(tables.SILVER_CALENDAR)
    assert [rows.count() for rows in merged if "Window" in get_executed_plan(rows)] == [
        27
    ]
    assert untuned.read(tables.SILVER_CALENDAR).count() == 63


def test_the_fact_is_written_from_bronze_without_sorting_its_days(
    untuned, odd_dir, written
):
    queries.fact_calendar_availability(untuned.spark, odd_dir, untuned.path)
    [rows] = written(FACT)
    assert not sorts_days(rows)
    assert_stored_matches_sql(untuned, odd_dir, FACT)


def test_the_fact_sorts_only_silver_files_of_unknown_order(untuned, delivered, written):
    old = delivered(*"312")
    new = delivered(*"21", quarter="2025-Q2")
    clean.build_silver(untuned, old.bronze_listings, old.bronze_calendar)
    star.build_star(untuned, old.bronze_neighbourhoods)
    touched = clean.merge_silver(untuned, new.bronze_listings, new.bronze_calendar)
    star.sync_star_from_silver(untuned, *touched)
    assert list(map(sorts_days, written(FACT))) == [False, False]
    assert_files_are_sorted(untuned.read(FACT))

    by_date = untuned.read(tables.SILVER_CALENDAR).sortWithinPartitions(
        *tables.SNAPSHOT_KEY, "date"
    )
    untuned.store(tables.SILVER_CALENDAR, by_date, arranged=True)
    star.sync_star_from_silver(untuned, *touched)
    assert list(map(sorts_days, written(FACT))) == [True]
    assert_files_are_sorted(untuned.read(FACT))
