"""Tests for the end-to-end load, failure recovery, SQL views and the CLI."""

from contextlib import nullcontext
from dataclasses import dataclass, replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from quarterhouse.cli import main
from quarterhouse.jobs import histories, maintenance, serving, star
from quarterhouse.jobs.load import (
    TaskFailedError,
    get_load_metrics,
    load_warehouse,
    get_table_status,
)
from quarterhouse.jobs.queries import serving_views
from quarterhouse.jobs.task_log import TaskLog
from quarterhouse.jobs.update import IncompleteLoadError, update_warehouse
from quarterhouse.plans import tables
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.quality.audits import snapshot_totals
from quarterhouse.quality.queries import layer_row_counts
from quarterhouse.reports.queries import market_overview
from quarterhouse.sources import landing
from quarterhouse.sources.landing import CALENDAR, LISTINGS, IncompleteLandingError
from quarterhouse.sources.local import create_local_df
from tests.compare import (
    assert_tables_equal,
    assert_stored_matches_sql,
    run_reference_sql,
    sorted_rows,
)
from tests.made_up import (
    FIRST_INGESTED_AT,
    write_landing_file,
    write_landing_files,
    listing_row,
    calendar_row,
    make_dirty_extracts,
    write_extracts,
)

MANIFEST_SCHEMA = "city string, quarter_label string"
GOLD_TABLES = (*tables.STAR_SCHEMA_SPECS, tables.DIM_HOST, tables.DIM_LISTING)


@dataclass(frozen=True)
class LandingFixture:
    """A landing directory, plus extracts of the same rows for the reference SQL to read."""

    landing_dir: str
    snapshots: list
    data_dir: str

    def load(self, warehouse: Warehouse) -> Warehouse:
        manifest_df = create_local_df(warehouse.spark, self.snapshots, MANIFEST_SCHEMA)
        return load_warehouse(self.landing_dir, manifest_df, warehouse.path)

    def update(self, warehouse: Warehouse) -> Warehouse:
        manifest_df = create_local_df(warehouse.spark, self.snapshots, MANIFEST_SCHEMA)
        return update_warehouse(self.landing_dir, manifest_df, warehouse.path)


def deliver(base_dir: Path, *datasets: list[dict]) -> LandingFixture:
    def to_ingested_row(row: dict) -> dict:
        fields = {name: value or None for name, value in row.items()}
        return fields | {"_ingested_at": FIRST_INGESTED_AT}

    rows = [list(map(to_ingested_row, dataset)) for dataset in datasets]
    snapshots = write_landing_files(base_dir / "landing", *rows)
    return LandingFixture(
        str(base_dir / "landing"), snapshots, write_extracts(base_dir, *rows)
    )


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> LandingFixture:
    return deliver(tmp_path_factory.mktemp("delivery"), *make_dirty_extracts(seed=11))


@pytest.fixture(scope="module")
def loaded(spark, delivery, tmp_path_factory) -> Warehouse:
    return delivery.load(Warehouse(spark, str(tmp_path_factory.mktemp("loaded"))))


def test_load_builds_gold_and_history_tables_from_landing_files(loaded, delivery):
    assert_stored_matches_sql(loaded, delivery.data_dir, *GOLD_TABLES)


def test_every_view_matches_reference_sql(spark, loaded, delivery):
    views = serving.register_views(loaded)
    assert len(views) == 12
    for view in views:
        view_df = spark.sql(f"SELECT * FROM {view}")
        expected = run_reference_sql(delivery.data_dir, view.removeprefix("vw_"))
        if view in ("vw_fact_listing_snapshot", "vw_dim_listing"):
            expected = expected.drop_columns("neighbourhood_name")
        assert_tables_equal(view_df, expected)

    kpis = serving.query_snapshot_kpis(spark).collect()
    assert sorted((row.city, row.quarter_label) for row in kpis) == delivery.snapshots
    assert (
        sum(row.listing_versions for row in kpis)
        == spark.table("vw_dim_listing").count()
    )


def test_view_summary_includes_empty_views(spark, empty_dir):
    views = sorted_rows(serving_views(spark, empty_dir))
    assert [row_count for _, row_count, _ in views] == [0] * 12
    date_columns = "date,date_key,year,month,day,day_of_week,is_weekend,quarter"
    assert ("vw_dim_date", 0, date_columns) in views


def test_reports_on_a_warehouse_read_its_stored_tables(spark, loaded, delivery):
    overview_df = market_overview(spark, loaded.path)
    assert all("/gold/" in file for file in overview_df.inputFiles())
    assert_tables_equal(
        overview_df, run_reference_sql(delivery.data_dir, "market_overview")
    )
    counts_df = layer_row_counts(spark, loaded.path)
    assert_tables_equal(
        counts_df, run_reference_sql(delivery.data_dir, "layer_row_counts")
    )


def test_failed_load_resumes_at_the_failed_task(delivery, warehouse, stop_writes):
    with stop_writes(warehouse.table(tables.FACT_CALENDAR_AVAILABILITY)) as exc_info:
        delivery.load(warehouse)
    assert exc_info.value.outcome == TaskLog(warehouse).outcomes()[-1]
    assert exc_info.value.outcome.task == "gold"
    assert warehouse.table(tables.DIM_DATE).exists()
    assert not warehouse.table(tables.DIM_HOST).exists()

    delivery.load(warehouse)

    for name, _, run in sorted_rows(get_table_status(warehouse)):
        assert run == (1 if name.startswith(("bronze", "silver")) else 2)
    assert_stored_matches_sql(warehouse, delivery.data_dir, *GOLD_TABLES)
    audit_df = warehouse.read(tables.BRONZE_AUDIT).select("file_path")
    assert_tables_equal(audit_df, audit_df.distinct())


def test_load_reruns_all_tasks_after_a_completed_run_or_file_changes(
    tmp_path, warehouse, stop_writes
):
    with stop_writes(warehouse.table(tables.SILVER_CALENDAR)):
        deliver(tmp_path, [listing_row("1")]).load(warehouse)
    assert TaskLog(warehouse).finished_tasks() == {"ingest": 1, "silver_listings": 1}

    corrected = deliver(tmp_path, [listing_row("1"), listing_row("added later")])
    for run in (2, 3):
        corrected.load(warehouse)
        assert set(TaskLog(warehouse).finished_tasks().values()) == {run}
        assert_stored_matches_sql(warehouse, corrected.data_dir, tables.DIM_LISTING)


def test_missing_files_fail_the_ingest_task(tmp_path, warehouse):
    with pytest.raises(
        TaskFailedError, match="(?s)ingest.*MISSING: listings/city=alba"
    ):
        LandingFixture(str(tmp_path / "nothing"), [("alba", "2025-Q1")], "").load(
            warehouse
        )


def test_incremental_update_matches_full_load_after_interruption(
    delivery, warehouse, stop_writes
):
    replace(delivery, snapshots=[("alba", "2025-Q1"), ("alba", "2025-Q3")]).load(
        warehouse
    )
    old_files = set(warehouse.read(tables.FACT_CALENDAR_AVAILABILITY).inputFiles())

    with stop_writes(warehouse.table(tables.DIM_HOST)):
        delivery.update(warehouse)
    delivery.update(warehouse)

    assert_stored_matches_sql(warehouse, delivery.data_dir, *GOLD_TABLES)
    assert old_files < set(
        warehouse.read(tables.FACT_CALENDAR_AVAILABILITY).inputFiles()
    )
    landing_dir = Path(delivery.landing_dir)
    files = sorted(
        (str(file.relative_to(landing_dir)),) for file in landing_dir.rglob("*.csv*")
    )
    assert sorted_rows(warehouse.read(tables.BRONZE_AUDIT).select("file_path")) == files


def test_republished_files_replace_previously_loaded_rows(
    tmp_path, warehouse, stop_writes
):
    other_city = {"_source_city": "são brás"}
    unchanged_listing = listing_row("1", neighbourhood_cleansed="Docks")
    old_listings = [
        unchanged_listing,
        listing_row("1", "2025-Q2", bedrooms="2"),
        listing_row("2", **other_city),
    ]
    calendar = [
        calendar_row("1", "2025-03-01"),
        calendar_row("2", "2027-01-01", **other_city),
    ]
    deliver(tmp_path, old_listings, calendar).load(warehouse)

    new_listings = [
        unchanged_listing,
        listing_row("renumbered", "2025-Q2", host_id="other"),
    ]
    neighbourhoods = [{"neighbourhood": "Docks", "_source_city": "alba"}]
    republished = deliver(tmp_path, new_listings, calendar[:1], neighbourhoods)
    emptied_snapshot = ("são brás", "2025-Q1")
    write_landing_file(tmp_path / "landing", LISTINGS, "id\n", *emptied_snapshot)
    write_landing_file(
        tmp_path / "landing", CALENDAR, "listing_id\n", *emptied_snapshot
    )
    republished.snapshots.append(emptied_snapshot)

    with stop_writes(warehouse.table(tables.DIM_LISTING_CURRENT)):
        republished.update(warehouse)
    republished.update(warehouse)

    assert_stored_matches_sql(warehouse, republished.data_dir, *GOLD_TABLES)
    counts_df = layer_row_counts(warehouse.spark, warehouse.path)
    assert_tables_equal(
        counts_df, run_reference_sql(republished.data_dir, "layer_row_counts")
    )


@pytest.mark.parametrize("stopped", [False, True], ids=["update", "resumed load"])
def test_correction_with_same_file_size_propagates_to_gold(
    tmp_path, warehouse, stop_writes, stopped
):
    neighbourhoods = [{"neighbourhood": "Ab", "_source_city": "alba"}]
    delivery = deliver(
        tmp_path, [listing_row("1", neighbourhood_cleansed="Aa")], [], neighbourhoods
    )
    with (
        stop_writes(warehouse.table(tables.SILVER_CALENDAR))
        if stopped
        else nullcontext()
    ):
        delivery.load(warehouse)

    [file] = Path(delivery.landing_dir).rglob("neighbourhoods.csv")
    file.write_text(file.read_text().replace("Ab", "Aa"))
    (delivery.load if stopped else delivery.update)(warehouse)

    assert snapshot_totals(warehouse).first().matched_listings == 1


def test_load_lists_files_once_and_records_quality_metrics(
    tmp_path, warehouse, monkeypatch
):
    listings = [
        *[listing_row("1", price="junk", bedrooms="1")] * 2,
        listing_row("1", "2025-Q2", price="$0", bedrooms="2"),
        listing_row("2", "2025-Q2", host_id=None),
    ]
    calendar = [
        *[calendar_row("1", "2025-03-01", minimum_nights="3", maximum_nights="2")] * 2,
        calendar_row("1", "2025-03-01", available="T"),
        *(calendar_row("1", day) for day in ("n/a", None)),
    ]
    list_files_spy = Mock(wraps=landing.list_files)
    monkeypatch.setattr(landing, "list_files", list_files_spy)

    deliver(tmp_path, listings, calendar).load(warehouse)

    assert list_files_spy.call_count == 1
    assert sorted_rows(get_load_metrics(warehouse)) == [
        ("dim_host", "2025-Q1", "changed_entities", 0, 1, 0),
        ("dim_host", "2025-Q1", "inserted_rows", 1, 1, 100),
        ("dim_host", "2025-Q1", "new_entities", 1, 1, 100),
        ("dim_host", "2025-Q2", "changed_entities", 0, 2, 0),
        ("dim_host", "2025-Q2", "inserted_rows", 1, 2, 50),
        ("dim_host", "2025-Q2", "new_entities", 1, 2, 50),
        ("dim_listing", "2025-Q1", "changed_entities", 0, 1, 0),
        ("dim_listing", "2025-Q1", "inserted_rows", 1, 1, 100),
        ("dim_listing", "2025-Q1", "new_entities", 1, 1, 100),
        ("dim_listing", "2025-Q2", "changed_entities", 1, 2, 50),
        ("dim_listing", "2025-Q2", "inserted_rows", 2, 2, 100),
        ("dim_listing", "2025-Q2", "new_entities", 1, 2, 50),
        ("silver_calendar", None, "invalid_availability_rows", 1, 5, 20),
        ("silver_calendar", None, "nights_anomaly_rows", 2, 5, 40),
        ("silver_calendar", None, "null_date_rows", 2, 5, 40),
        ("silver_calendar", None, "rows_removed", 3, 5, 60),
        ("silver_listings", None, "null_price_rows", 3, 4, 75),
        ("silver_listings", None, "rows_removed", 1, 4, 25),
    ]


def test_empty_load_preserves_metrics_from_earlier_runs(tmp_path, warehouse):
    for _ in range(2):
        deliver(tmp_path).load(warehouse)
    assert [row[3:] for row in sorted_rows(get_load_metrics(warehouse))] == [
        (0, 0, None)
    ] * 6
    assert sorted_rows(TaskLog(warehouse).figures().groupBy("run").count()) == [
        (1, 6),
        (2, 6),
    ]


def test_load_writes_facts_once_and_subsequent_compaction_is_a_noop(loaded):
    assert [loaded.table(spec).superseded_folders() for spec in tables.FACT_SPECS] == [
        [],
        [],
    ]
    paths_before = sorted(Path(loaded.path).rglob("*"))
    maintenance.compact_gold(loaded)
    assert sorted(Path(loaded.path).rglob("*")) == paths_before


def test_views_reflect_updates_to_their_source_tables(spark, tmp_path, warehouse):
    q1_dir = write_extracts(
        tmp_path / "first", [listing_row("1", host_is_superhost="t")]
    )
    q2_dir = write_extracts(
        tmp_path / "second", [listing_row("1", "2025-Q2", host_is_superhost="f")]
    )
    serving_views(spark, q1_dir, warehouse.path)
    views = ["vw_city_comparison_summary", "vw_dim_date", "vw_superhost_status_changes"]

    def get_freshness() -> list:
        return [
            row[1:] for row in sorted_rows(serving.get_view_freshness(spark, views))
        ]

    new_batch = Layers(spark, q2_dir)
    star.refresh_star(warehouse, new_batch.bronze_listings, new_batch.bronze_calendar)
    assert get_freshness() == [(2, "2025-Q2"), (0, None), (0, None)]
    histories.merge_new_quarters(
        warehouse, warehouse.read(tables.FACT_LISTING_SNAPSHOT)
    )
    Warehouse(spark).store(tables.DIM_HOST, new_batch.dim_host)
    assert get_freshness() == [(2, "2025-Q2"), (0, None), (1, "2025-Q2")]


def test_update_without_new_files_writes_nothing(loaded, delivery, tmp_path):
    paths_before = sorted(Path(loaded.path).rglob("*"))
    delivery.update(loaded)
    replace(delivery, landing_dir=str(tmp_path / "cleared")).update(loaded)

    with pytest.raises(IncompleteLandingError, match="2030-Q1"):
        replace(delivery, snapshots=[("alba", "2030-Q1")]).update(loaded)
    assert sorted(Path(loaded.path).rglob("*")) == paths_before


def test_update_requires_a_completed_load(delivery, warehouse):
    with pytest.raises(IncompleteLoadError):
        delivery.update(warehouse)


def test_command_line(spark, loaded, delivery, tmp_path, capsys):
    manifest = tmp_path / "manifest.csv"
    manifest.write_text("quarter_label,city\n2025-Q2,007\n2030-Q1,alba\n")

    def run_cli(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    assert "report listing_churn: " in run_cli("list")
    assert "MISSING" in run_cli("check", delivery.landing_dir, manifest)
    load_output = run_cli(
        "load", delivery.landing_dir, manifest, tmp_path / "w", "--complete-cities-only"
    )
    assert "dim_listing" in load_output
    warehouse = Warehouse(spark, tmp_path / "w")
    warehouse.store(
        tables.FACT_LISTING_SNAPSHOT, warehouse.read(tables.FACT_LISTING_SNAPSHOT)
    )
    assert "/gold/fact_listing_snapshot/_writes/write=1-" in run_cli(
        "superseded", warehouse.path
    )
    assert "|true " in run_cli("layout", loaded.path)
    assert "SOUND" in run_cli("check", delivery.landing_dir, manifest, "--contents")
    assert "null_price_rows" in run_cli("quality", tmp_path / "w")
    assert "record_text" in run_cli(
        "malformed", delivery.landing_dir, manifest, tmp_path / "w"
    )
    update_output = run_cli(
        "update",
        delivery.landing_dir,
        manifest,
        tmp_path / "w",
        "--complete-cities-only",
    )
    assert update_output == load_output
    assert "|007 |" in run_cli(
        "sql", tmp_path / "w", "SELECT DISTINCT city FROM vw_dim_host"
    )
    assert "Sunday" in run_cli(
        "build", "dim_date", delivery.data_dir, tmp_path / "dates"
    )
    run_cli("report", "listing_churn", loaded.path, "--output", tmp_path / "churn")
    churn_df = spark.read.parquet(str(tmp_path / "churn"))
    assert_tables_equal(churn_df, run_reference_sql(delivery.data_dir, "listing_churn"))
