"""Tests for batched ingestion with simulated interruptions and file corruption."""

import random

import pytest

from quarterhouse.cli import main
from quarterhouse.jobs.file_log import FileLog
from quarterhouse.jobs.ingest import add_files, ingest
from quarterhouse.jobs.load import TaskFailedError, is_loaded, load_warehouse
from quarterhouse.plans import tables
from quarterhouse.quality.ingests import file_histories
from quarterhouse.sources import landing
from quarterhouse.sources.landing import CALENDAR, LISTINGS, CorruptFilesError, Delivery
from quarterhouse.sources.local import create_local_df
from tests.compare import sorted_rows
from tests.made_up import (
    truncate_file,
    write_landing_file,
    write_landing_files,
    listing_row,
    calendar_row,
)

SNAPSHOTS = [("alba", "2025-Q1"), ("alba", "2025-Q2"), ("bora", "2025-Q1")]
EXPECTED_BRONZE_ROWS = [[(f"{city} {quarter}",) for city, quarter in SNAPSHOTS]] * 2 + [
    [("alba",), ("bora",)]
]
FILE_COUNT = 8


@pytest.fixture
def folder(tmp_path):
    """Create a landing directory where each file has one record identifying its partition."""
    listings = [listing_row(f"{c} {q}", q, _source_city=c) for c, q in SNAPSHOTS]
    calendar_rows = [
        calendar_row(f"{c} {q}", "2025-03-01", q, _source_city=c) for c, q in SNAPSHOTS
    ]
    neighbourhoods = [
        {"neighbourhood": city, "_source_city": city} for city in ("alba", "bora")
    ]
    write_landing_files(tmp_path / "landing", listings, calendar_rows, neighbourhoods)
    return tmp_path / "landing"


@pytest.fixture
def manifest(spark):
    return lambda snapshots: create_local_df(
        spark, snapshots, "city string, quarter_label string"
    )


@pytest.fixture
def delivery(folder, manifest):
    def make_pending_files(batch_size=None, snapshots=SNAPSHOTS) -> Delivery:
        return Delivery.expected(manifest(snapshots), str(folder), batch_size)

    return make_pending_files


@pytest.fixture
def opened(monkeypatch) -> list[list[str]]:
    """Record the paths passed to `read_headers` per batch. Every parsed file goes through it."""
    batches, read_headers = [], landing.read_headers

    def spy(spark, root, paths):
        batches.append(paths)
        return read_headers(spark, root, paths)

    monkeypatch.setattr(landing, "read_headers", spy)
    return batches


def read_bronze_rows(warehouse) -> list[list[tuple]]:
    key_columns = zip(
        tables.BRONZE_TABLES_BY_DATASET.values(), ("id", "listing_id", "neighbourhood")
    )
    return [
        sorted_rows(warehouse.read(spec).select(column)) for spec, column in key_columns
    ]


def get_audit_row_counts(warehouse) -> list[int]:
    return [file.audit_rows for file in file_histories(warehouse).collect()]


def test_ingest_limits_batch_size_and_merges_schemas(
    folder, delivery, warehouse, opened
):
    write_landing_file(
        folder, LISTINGS, f"id,licence\nalba 2025-Q1,{'x' * 9_000}y\n", *SNAPSHOTS[0]
    )
    write_landing_file(folder, LISTINGS, "Licence,id\nb,alba 2025-Q2\n", *SNAPSHOTS[1])
    ingest(warehouse, delivery(batch_size=3))

    assert list(map(len, opened)) == [3, 3, 2]
    assert (read_bronze_rows(warehouse), get_audit_row_counts(warehouse)) == (
        EXPECTED_BRONZE_ROWS,
        [1] * FILE_COUNT,
    )
    column_names = warehouse.read(tables.BRONZE_LISTINGS).columns
    assert sorted(name[:7] for name in column_names if "icence" in name) == [
        "Licence",
        "licence",
    ]


def test_resumed_ingest_skips_completed_batches(
    delivery, warehouse, opened, monkeypatch
):
    original_record = FileLog.record

    def fail_before_logging_second_batch(*args):
        if len(opened) == 2:
            raise OSError("storage went away")
        original_record(*args)

    monkeypatch.setattr(FileLog, "record", fail_before_logging_second_batch)
    with pytest.raises(OSError, match="went away"):
        ingest(warehouse, delivery(batch_size=3))
    assert FileLog(warehouse).is_unfinished

    monkeypatch.setattr(FileLog, "record", original_record)
    ingest(warehouse, delivery())

    first_batch, second_batch, resumed_batch = map(set, opened)
    assert (
        not first_batch & resumed_batch
        and second_batch < resumed_batch
        and len(resumed_batch) == FILE_COUNT - 3
    )
    assert (read_bronze_rows(warehouse), get_audit_row_counts(warehouse)) == (
        EXPECTED_BRONZE_ROWS,
        [1] * FILE_COUNT,
    )
    assert not FileLog(warehouse).is_unfinished


@pytest.mark.parametrize(
    "stopped", [tables.BRONZE_CALENDAR, tables.LOADED_FILES], ids=lambda spec: spec.name
)
def test_interrupted_reingest_overwrites_bronze_on_retry(
    delivery, warehouse, stop_writes, stopped
):
    ingest(warehouse, delivery())
    with stop_writes(warehouse.table(stopped)):
        ingest(warehouse, delivery(snapshots=SNAPSHOTS[2:]))
    ingest(warehouse, delivery(snapshots=SNAPSHOTS[2:]))
    assert read_bronze_rows(warehouse) == [rows[-1:] for rows in EXPECTED_BRONZE_ROWS]
    assert sorted(get_audit_row_counts(warehouse)) == [1] * 5 + [2] * 3


def test_unlogged_rows_are_deleted_when_snapshot_is_removed_from_manifest(
    delivery, warehouse, stop_writes
):
    with stop_writes(warehouse.table(tables.FILE_OUTCOMES)):
        ingest(warehouse, delivery())
    ingest(warehouse, delivery(snapshots=SNAPSHOTS[2:]))
    assert read_bronze_rows(warehouse) == [rows[-1:] for rows in EXPECTED_BRONZE_ROWS]


def test_corrupt_files_do_not_block_valid_files_or_leave_partial_rows(
    folder, delivery, warehouse, opened, setting
):
    setting("spark.sql.files.ignoreCorruptFiles", True)
    original_bytes = {path: path.read_bytes() for path in folder.rglob("*.gz")}
    records = "".join(f"{random.Random(seed).random()}\n" for seed in range(40_000))
    corrupt_files = {
        write_landing_file(folder, LISTINGS, f"id\n{records}", *SNAPSHOTS[0]),
        write_landing_file(folder, CALENDAR, f"listing_id\n{records}", *SNAPSHOTS[0]),
        write_landing_file(folder, CALENDAR, "listing_id\n", *SNAPSHOTS[1]),
    }
    for file in corrupt_files:
        truncate_file(folder / file)

    with pytest.raises(CorruptFilesError) as exc_info:
        ingest(warehouse, delivery(batch_size=5))
    assert exc_info.value.problems.keys() == corrupt_files
    assert all(file in str(exc_info.value) for file in corrupt_files)
    assert read_bronze_rows(warehouse) == [
        EXPECTED_BRONZE_ROWS[0][1:],
        EXPECTED_BRONZE_ROWS[1][2:],
        EXPECTED_BRONZE_ROWS[2],
    ]

    for file in corrupt_files:
        (folder / file).write_bytes(original_bytes[folder / file])
    ingest(warehouse, delivery(batch_size=5))

    assert (
        read_bronze_rows(warehouse) == EXPECTED_BRONZE_ROWS
        and set(opened[-1]) == corrupt_files
    )
    for file, _, *history in sorted_rows(file_histories(warehouse)):
        assert history == (
            ["DAMAGED", 2, 1, 1] if file in corrupt_files else ["SUCCESS", 1, 1, 1]
        )


def test_resumed_ingest_applies_manifest_and_file_changes(
    folder, delivery, warehouse, opened
):
    corrupt_file = folder / write_landing_file(
        folder, CALENDAR, "listing_id\nalba 2025-Q1\n", *SNAPSHOTS[0]
    )
    original_bytes = truncate_file(corrupt_file)
    for snapshots in (SNAPSHOTS, SNAPSHOTS[:1]):
        with pytest.raises(CorruptFilesError):
            ingest(warehouse, delivery(snapshots=snapshots))
    assert read_bronze_rows(warehouse) == [[("alba 2025-Q1",)], [], [("alba",)]]

    corrupt_file.write_bytes(original_bytes)
    write_landing_file(folder, LISTINGS, "id\nissued again\n", *SNAPSHOTS[0])
    ingest(warehouse, delivery(snapshots=SNAPSHOTS[:2]))

    assert read_bronze_rows(warehouse) == [
        [("alba 2025-Q2",), ("issued again",)],
        EXPECTED_BRONZE_ROWS[1][:2],
        [("alba",)],
    ]
    assert len(opened[-1]) == 4
    assert (
        warehouse.read(tables.LOADED_FILES).count()
        == sum(get_audit_row_counts(warehouse))
        == 5
    )


def test_corrupt_redelivered_file_preserves_existing_rows(
    folder, delivery, warehouse, opened
):
    ingest(warehouse, delivery())
    truncate_file(
        folder / write_landing_file(folder, LISTINGS, "id\nbroken\n", *SNAPSHOTS[0])
    )
    write_landing_file(folder, LISTINGS, "id\nissued again\n", *SNAPSHOTS[2])
    with pytest.raises(CorruptFilesError):
        add_files(warehouse, delivery())
    assert (
        read_bronze_rows(warehouse)[0]
        == [*EXPECTED_BRONZE_ROWS[0][:2], ("issued again",)]
        and len(opened[-1]) == 2
    )


def test_load_fails_on_corrupt_file_and_resumes_after_repair(
    folder, manifest, warehouse, opened, capsys
):
    corrupt_file = write_landing_file(
        folder, LISTINGS, "id\nbora 2025-Q1\n", *SNAPSHOTS[2]
    )
    original_bytes = truncate_file(folder / corrupt_file)
    with pytest.raises(TaskFailedError, match=f"(?s)ingest.*{corrupt_file}"):
        load_warehouse(str(folder), manifest(SNAPSHOTS), warehouse.path)
    assert not warehouse.table(tables.SILVER_LISTINGS).exists()
    main(["files", warehouse.path])
    assert capsys.readouterr().out.count("DAMAGED") == 1

    (folder / corrupt_file).write_bytes(original_bytes)
    load_warehouse(str(folder), manifest(SNAPSHOTS), warehouse.path)

    assert opened[-1] == [corrupt_file] and is_loaded(warehouse)
    assert (
        sorted_rows(warehouse.read(tables.DIM_LISTING).select("listing_id"))
        == EXPECTED_BRONZE_ROWS[0]
    )
