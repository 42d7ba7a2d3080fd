"""Incremental merges and refreshes match a full build, even with split or replayed input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterhouse.jobs import clean, histories, star
from quarterhouse.jobs.histories import HISTORIES, HOST_HISTORY, LISTING_HISTORY
from quarterhouse.jobs.latest_state import merge_latest_state, read_latest_state
from quarterhouse.plans import silver, tables
from quarterhouse.plans.history import late_arriving_snapshots
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.session import materialize
from quarterhouse.sources.table import Table
from tests.compare import (
    assert_tables_equal,
    assert_stored_matches_sql,
    run_reference_sql,
    sorted_rows,
)
from tests.made_up import LATE_INGESTED_AT, listing_row, calendar_row, write_extracts


@pytest.fixture(scope="module")
def fact(odd):
    return materialize(odd.fact_listing_snapshot)


@pytest.fixture
def extracts(spark, tmp_path_factory):
    return lambda *rows: Layers(
        spark, write_extracts(tmp_path_factory.mktemp("extracts"), *rows)
    )


def split_in_two(df):
    in_first_batch = F.hash(*df.columns) % 2 == 0
    return df.where(in_first_batch), df.where(~in_first_batch)


def test_silver_merge_matches_full_build(odd, odd_dir, warehouse):
    for merge, bronze_df in [
        (clean.merge_silver_listings, odd.bronze_listings),
        (clean.merge_silver_calendar, odd.bronze_calendar),
    ]:
        first_batch, second_batch = split_in_two(bronze_df)
        for batch in (first_batch, second_batch, first_batch):
            merge(warehouse, batch)
    assert_stored_matches_sql(
        warehouse, odd_dir, tables.SILVER_LISTINGS, tables.SILVER_CALENDAR
    )


@pytest.mark.parametrize("key_bytes", [0, 7_000], ids=["no snapshot", "some snapshots"])
def test_calendar_merge_result_is_independent_of_key_size_limit(
    odd, odd_dir, warehouse, key_bytes
):
    is_late = (col("_ingested_at") == LATE_INGESTED_AT) & ~col("listing_id").eqNullSafe(
        "1"
    )
    clean.build_silver_calendar(warehouse, odd.bronze_calendar.where(~is_late))
    clean.merge_silver_calendar(
        warehouse, odd.bronze_calendar.where(is_late), key_bytes
    )
    assert_stored_matches_sql(warehouse, odd_dir, tables.SILVER_CALENDAR)


def test_late_row_shuffles_only_affected_listing(
    extracts, warehouse, monkeypatch, setting, capsys
):
    calendar_rows = [
        calendar_row(id, f"2025-03-0{day}")
        for id in (None, *"12345")
        for day in range(1, 10)
    ]
    clean.build_silver_calendar(warehouse, extracts([], calendar_rows).bronze_calendar)
    calendar_blocks = silver.calendar_blocks
    replace_partitions = Table.replace_partitions
    shuffled_ids = []

    def spy_calendar_blocks(bronze, *, settled, **options):
        shuffled_ids.extend(sorted_rows(settled.select("listing_id").distinct()))
        return calendar_blocks(bronze, settled=settled, **options)

    def explain_and_replace_partitions(table, df, **options):
        df.explain()
        replace_partitions(table, df, **options)

    monkeypatch.setattr(silver, "calendar_blocks", spy_calendar_blocks)
    monkeypatch.setattr(Table, "replace_partitions", explain_and_replace_partitions)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    late_rows = [
        calendar_row(None, "2025-03-02", available="f", _ingested_at=LATE_INGESTED_AT)
    ]
    clean.merge_silver_calendar(warehouse, extracts([], late_rows).bronze_calendar)

    assert shuffled_ids == [(None,)]
    unaffected_plan = (
        capsys.readouterr()
        .out.rpartition("BroadcastHashJoin")[2]
        .partition("FileScan")[0]
    )
    assert "LeftAnti" in unaffected_plan and "Exchange" not in unaffected_plan
    availability_counts = (
        warehouse.read(tables.SILVER_CALENDAR).groupBy("available").count()
    )
    assert sorted_rows(availability_counts) == [(False, 1), (True, 53)]


def test_correction_replaces_entire_row(extracts, warehouse):
    initial_rows = [
        listing_row(id, price="$5") for id in ("kept", "blanked", "repeated", None)
    ]
    late_rows = [
        listing_row(id, _ingested_at=LATE_INGESTED_AT)
        for id in ("blanked", "added", None)
    ]
    late_rows.append(listing_row("repeated", price="$5", _ingested_at=LATE_INGESTED_AT))
    before_df = clean.build_silver_listings(
        warehouse, extracts(initial_rows).bronze_listings
    )
    clean.merge_silver_listings(warehouse, extracts(late_rows).bronze_listings)

    actions_df = clean.classify_merge_actions(
        before_df, warehouse.read(tables.SILVER_LISTINGS)
    )
    assert sorted_rows(actions_df.select("listing_id", "price", "merge_action")) == [
        ("added", None, "INSERTED"),
        ("blanked", None, "UPDATED"),
        ("kept", 5.0, "KEPT"),
        ("repeated", 5.0, "UPDATED"),
        (None, None, "UPDATED"),
    ]


def test_star_refresh_matches_full_rebuild_after_interruption(
    odd, odd_dir, warehouse, stop_writes
):
    is_new = (col("_source_quarter") >= "2025-Q3") | (col("_source_city") == "007")
    is_new |= (col("_source_city") == "alba") & (
        col("_ingested_at") == LATE_INGESTED_AT
    )
    bronze_dfs = odd.bronze_listings, odd.bronze_calendar
    clean.build_silver(warehouse, *(df.where(~is_new) for df in bronze_dfs))
    star.build_star(warehouse, odd.bronze_neighbourhoods)
    new_dfs = [df.where(is_new) for df in bronze_dfs]

    with stop_writes(warehouse.table(tables.DIM_HOST_CURRENT)):
        star.refresh_star(warehouse, *new_dfs)
    star.refresh_star(warehouse, *new_dfs)
    assert_stored_matches_sql(warehouse, odd_dir, *tables.STAR_SCHEMA_SPECS)

    rerun_report = star.refresh_star(warehouse, *new_dfs)
    assert rerun_report.where(
        "rows_inserted + rows_updated + rows_deleted > 0"
    ).isEmpty()


def test_star_refresh_reports_changes_and_preserves_existing_fact_files(
    extracts, warehouse
):
    old = extracts(
        [listing_row("1", host_id="seller"), listing_row("2")],
        [calendar_row("1", "2025-03-01")],
    )
    new = extracts(
        [listing_row("1", "2025-Q2", host_id="buyer"), listing_row("3", "2025-Q2")],
        [calendar_row("1", "2025-03-04", "2025-Q2")],
    )
    clean.build_silver(warehouse, old.bronze_listings, old.bronze_calendar)
    star.build_star(warehouse, old.bronze_neighbourhoods)
    fact_specs = tables.FACT_CALENDAR_AVAILABILITY, tables.FACT_LISTING_SNAPSHOT
    old_files = {spec: set(warehouse.read(spec).inputFiles()) for spec in fact_specs}

    report = star.refresh_star(warehouse, new.bronze_listings, new.bronze_calendar)

    assert sorted_rows(report) == [
        ("dim_date", None, 1, 3, 0, 0, 4),
        ("dim_host_current", "alba", 2, 1, 1, 1, 2),
        ("dim_listing_current", "alba", 2, 1, 1, 0, 3),
        ("fact_calendar_availability", "alba", 1, 1, 0, 0, 2),
        ("fact_listing_snapshot", "alba", 2, 2, 0, 0, 4),
    ]
    for spec in fact_specs:
        assert old_files[spec] < set(warehouse.read(spec).inputFiles())


def test_star_refresh_reports_corrections_to_existing_snapshot(extracts, warehouse):
    old = extracts(
        [listing_row("1"), listing_row("2")],
        [calendar_row(id, "2025-03-01") for id in "12"],
    )
    late_metadata = {"_ingested_at": LATE_INGESTED_AT}
    new = extracts(
        [listing_row("1", price="$5", **late_metadata)],
        [calendar_row(id, "2025-03-01", available="f", **late_metadata) for id in "23"],
    )
    clean.build_silver(warehouse, old.bronze_listings, old.bronze_calendar)
    star.build_star(warehouse, old.bronze_neighbourhoods)

    report = star.refresh_star(warehouse, new.bronze_listings, new.bronze_calendar)

    assert sorted_rows(report.where("table_name LIKE 'fact%'")) == [
        ("fact_calendar_availability", "alba", 2, 1, 1, 0, 3),
        ("fact_listing_snapshot", "alba", 2, 0, 1, 0, 2),
    ]


def test_latest_state_merge_is_order_independent_and_idempotent(
    odd, odd_dir, warehouse
):
    calendar_df = materialize(odd.silver_calendar)
    for quarter in ("2025-Q3", "2026-Q1", "2025-Q1", "2025-Q2", "2025-Q3"):
        merge_latest_state(
            warehouse, calendar_df.where(col("quarter_label") == quarter)
        )
    assert_tables_equal(
        read_latest_state(warehouse),
        run_reference_sql(odd_dir, "calendar_latest_state_merge"),
    )


def test_latest_state_applies_corrected_snapshot(extracts, warehouse):
    for available in "tf":
        snapshot = extracts([], [calendar_row("1", "2025-03-01", available=available)])
        merge_latest_state(warehouse, snapshot.silver_calendar)
    assert sorted_rows(read_latest_state(warehouse).select("available")) == [(False,)]


def test_latest_state_does_not_rewrite_unaffected_cities(extracts, warehouse):
    def merge_and_list_bora_files(*calendar_rows) -> set[str]:
        merge_latest_state(warehouse, extracts([], calendar_rows).silver_calendar)
        return {
            file for file in read_latest_state(warehouse).inputFiles() if "bora" in file
        }

    old_files = merge_and_list_bora_files(
        calendar_row("1", "2025-03-01"),
        calendar_row("1", "2025-03-01", _source_city="bora"),
    )
    assert (
        old_files
        and merge_and_list_bora_files(calendar_row("1", "2025-03-01", "2025-Q2"))
        == old_files
    )


def test_latest_state_updates_dates_in_any_four_digit_year(extracts, warehouse):
    days = ["0001-01-01", "0202-05-05", "1582-10-10", "9999-12-31"]
    calendar_rows = [calendar_row("1", day) for day in days]
    calendar_rows += [calendar_row("1", day, "2025-Q2", available="f") for day in days]
    merge_latest_state(warehouse, extracts([], calendar_rows).silver_calendar)
    state_df = read_latest_state(warehouse).selectExpr(
        "string(date)", "available", "first_quarter"
    )
    assert sorted_rows(state_df) == [(day, False, "2025-Q1") for day in days]


def test_history_merge_matches_reference_sql_and_is_idempotent(
    fact, odd_dir, warehouse
):
    histories.merge_new_quarters(warehouse, fact)
    assert_stored_matches_sql(warehouse, odd_dir, tables.DIM_HOST, tables.DIM_LISTING)

    assert histories.merge_new_quarters(warehouse, fact).isEmpty()
    for history in HISTORIES:
        histories.merge_quarter(warehouse, history, fact, "2026-Q1")
        with pytest.raises(histories.QuarterOutOfOrderError):
            histories.merge_quarter(warehouse, history, fact, "2025-Q3")
    assert_stored_matches_sql(warehouse, odd_dir, tables.DIM_HOST, tables.DIM_LISTING)


def test_history_merge_tracks_progress_per_city(fact, odd_dir, warehouse):
    for city in ("007", "alba", "são brás"):
        merge_log = histories.merge_new_quarters(
            warehouse, fact.where(col("city") == city)
        )
    assert sorted_rows(merge_log.select("quarter_label").distinct()) == [
        ("2025-Q1",),
        ("2025-Q3",),
    ]
    assert merge_log.where(
        "quarter_label = '2025-Q1' AND new_entities != snapshot_entities"
    ).isEmpty()
    assert_stored_matches_sql(warehouse, odd_dir, tables.DIM_HOST, tables.DIM_LISTING)


def test_merging_late_arriving_snapshot_requires_full_fact_table(
    fact, odd_dir, warehouse
):
    is_late = (col("city") == "alba") & (col("quarter_label") == "2025-Q2")
    histories.rebuild_history(warehouse, HOST_HISTORY, fact.where(~is_late))
    with pytest.raises(histories.IncompleteFactError, match="2025-Q3"):
        histories.merge_new_quarters(warehouse, fact.where(is_late), [HOST_HISTORY])
    histories.merge_new_quarters(warehouse, fact, [HOST_HISTORY])
    assert_stored_matches_sql(warehouse, odd_dir, tables.DIM_HOST)


def test_history_without_metadata_rejects_out_of_order_quarter(odd, fact, warehouse):
    warehouse.store(tables.DIM_HOST, odd.dim_host)
    with pytest.raises(histories.QuarterOutOfOrderError):
        histories.merge_quarter(warehouse, HOST_HISTORY, fact, "2025-Q1")


def test_interrupted_merge_resumes_from_unfinished_quarter(
    fact, odd_dir, warehouse, stop_writes
):
    before_df = histories.rebuild_history(
        warehouse, LISTING_HISTORY, fact.where("quarter_label < '2026-Q1'")
    )
    with stop_writes(warehouse.table(tables.DIM_LISTING)):
        histories.merge_new_quarters(warehouse, fact, [LISTING_HISTORY])
    assert_tables_equal(warehouse.read(tables.DIM_LISTING), before_df)

    merge_log = histories.merge_new_quarters(warehouse, fact, [LISTING_HISTORY])

    assert sorted_rows(merge_log.select("quarter_label")) == [("2026-Q1",)]
    assert_stored_matches_sql(warehouse, odd_dir, tables.DIM_LISTING)


def test_snapshot_is_late_only_if_ingested_strictly_after_newer_quarter(extracts):
    rows = [
        listing_row("1", "2025-Q1"),
        listing_row("1", "2025-Q1", _ingested_at=LATE_INGESTED_AT),
        listing_row("1", "2025-Q2", _ingested_at=LATE_INGESTED_AT),
        listing_row("1", "2025-Q4"),
        listing_row("1", "2025-Q1", _ingested_at=LATE_INGESTED_AT, _source_city="bora"),
    ]
    late_df = late_arriving_snapshots(extracts(rows).bronze_listings)
    assert sorted_rows(late_df.select(*tables.SNAPSHOT_KEY)) == [("alba", "2025-Q2")]


@pytest.mark.parametrize("history", HISTORIES, ids=lambda history: history.spec.name)
def test_backfill_changes_only_affected_city(fact, odd_dir, warehouse, history):
    is_late = (col("city") == "alba") & (col("quarter_label") == "2025-Q2")
    before_df = histories.rebuild_history(warehouse, history, fact.where(~is_late))
    histories.backfill(warehouse, history, fact, SnapshotSet.of(fact.where(is_late)))

    assert_stored_matches_sql(warehouse, odd_dir, history.spec)
    diff_df = histories.diff_versions(before_df, warehouse.read(history.spec))
    change_types = diff_df.select("city", "change_type").distinct()
    assert sorted_rows(change_types) == [("alba", "ADDED"), ("alba", "REMOVED")]


def test_backfill_defers_unmerged_quarters_to_next_merge(fact, odd_dir, warehouse):
    is_late = (col("city") == "alba") & (col("quarter_label") == "2025-Q1")
    histories.rebuild_history(
        warehouse,
        HOST_HISTORY,
        fact.where(~is_late).where("quarter_label <= '2025-Q2'"),
    )
    histories.backfill(
        warehouse, HOST_HISTORY, fact, SnapshotSet.of(fact.where(is_late))
    )
    histories.merge_new_quarters(warehouse, fact, [HOST_HISTORY])
    assert_stored_matches_sql(warehouse, odd_dir, tables.DIM_HOST)
