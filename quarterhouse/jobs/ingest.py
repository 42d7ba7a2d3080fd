"""Ingest landed CSV files into bronze as raw records, with lineage and an audit trail.

Files are loaded in batches, and each batch's outcome is logged before the next begins. After an
interrupted run, the next one parses only the files not yet in bronze. A corrupt file does not block
the others: the run loads all valid files and then fails with a list of the corrupt ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Set
from datetime import UTC, datetime
from functools import partial
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from quarterhouse.jobs.file_log import SUCCESS, WITHDRAWN, FileLog
from quarterhouse.operators.slices import partition_filter, distinct_partitions
from quarterhouse.operators.survivors import upsert
from quarterhouse.plans.tables import (
    BRONZE_AUDIT,
    BRONZE_TABLES_BY_DATASET,
    LOADED_FILES,
    MALFORMED_RECORDS,
)
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import map_in_parallel
from quarterhouse.sources.files import is_read_failure
from quarterhouse.sources.landing import (
    DATASETS,
    CorruptFilesError,
    Dataset,
    Delivery,
    FileBatch,
)
from quarterhouse.sources.table import Table

# Writes one dataset's files from a batch to its bronze table.
WriteFn = Callable[[Table, FileBatch, Dataset], None]


def utc_now() -> str:
    """Return the current UTC time as a fixed-width ISO-8601 string that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")


def ingest(warehouse: Warehouse, pending: Delivery, load_id: str | None = None) -> None:
    """Overwrite the three bronze tables with the pending files, and audit each file.

    Nothing is written unless every file has landed. An unfinished ingest is resumed, even with a
    different manifest, and is audited when it finishes. Ingests that share a `load_id` are
    audited only once.
    """
    pending.check()
    file_log = FileLog(warehouse)
    progress = {
        "first_run": file_log.first_run if file_log.can_resume else file_log.run
    }
    if file_log.can_resume:
        _delete_withdrawn_records(warehouse, file_log, pending)
        _load_batches(
            warehouse,
            file_log,
            pending.without(file_log.in_bronze()),
            repeat(_replace_batch_partitions),
        )
    else:
        _load_batches(
            warehouse,
            file_log,
            pending,
            chain([partial(_overwrite_batch, progress)], repeat(_append_batch)),
        )
    audit_files(
        warehouse, pending, utc_now(), load_id or f"ingest-{progress['first_run']}"
    )
    warehouse.table(LOADED_FILES).replace(pending.files.coalesce(1), progress=progress)


def add_files(warehouse: Warehouse, pending: Delivery) -> None:
    """Validate the pending files and load the new or modified ones into bronze.

    Each file replaces only the rows of its own snapshot or city. If a file is corrupt, the rows
    from its previous version are kept.
    """
    pending.check()
    file_log = FileLog(warehouse)
    _load_batches(
        warehouse,
        file_log,
        pending.without(file_log.in_bronze()),
        repeat(_replace_batch_partitions),
    )


def audit_files(
    warehouse: Warehouse, pending: Delivery, validated_at: str, load_id: str
) -> None:
    """Append one audit row per loaded file, unless this load has already been audited."""
    audit_table = warehouse.table(BRONZE_AUDIT)
    if audit_table.progress().get("load_id") != load_id:
        audit_columns = {"validated_at": lit(validated_at), "status": lit(SUCCESS)}
        entries_df = BRONZE_AUDIT.conform(pending.files.withColumns(audit_columns))
        audit_table.append(entries_df.coalesce(1), progress={"load_id": load_id})


def find_pending_files(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Filter the output of `landing.stat_expected_files` to new or modified files.

    Files that were loaded and later removed from the landing folder are excluded.
    """
    loaded_df = warehouse.read_or_empty(LOADED_FILES).select(
        struct("*").alias("loaded")
    )
    same_path, same_size, same_time = (
        col(name) == col("loaded")[name] for name in LOADED_FILES.columns
    )
    return files_df.join(
        loaded_df, same_path & (isnull("size_bytes") | same_size & same_time), "anti"
    )


def mark_loaded(warehouse: Warehouse, pending: Delivery) -> None:
    merged_df = upsert(
        warehouse.read_or_empty(LOADED_FILES), pending.files, LOADED_FILES.key
    )
    warehouse.table(LOADED_FILES).replace(merged_df.hint("rebalance"))


def store_malformed_records(warehouse: Warehouse, pending: Delivery) -> DataFrame:
    """Save a copy of every record padded or truncated in bronze, and return the stored table."""
    return warehouse.store(
        MALFORMED_RECORDS, pending.malformed_records().hint("rebalance")
    )


def _load_batches(
    warehouse: Warehouse,
    file_log: FileLog,
    pending: Delivery,
    write_fns: Iterable[WriteFn],
) -> None:
    """Write each batch to bronze with the next of `write_fns`, loading its datasets in parallel."""
    corrupt_files: dict[str, str] = {}
    for batch, write_fn in zip(pending.waves(), write_fns):
        load_dataset = partial(_write_valid_files, warehouse, write_fn, batch.opened())
        for skipped_files in map_in_parallel(warehouse.spark, load_dataset, DATASETS):
            corrupt_files |= skipped_files
        file_log.record(batch, SUCCESS, utc_now(), corrupt_files)
    if corrupt_files:
        raise CorruptFilesError(corrupt_files)


def _write_valid_files(
    warehouse: Warehouse, store: WriteFn, batch: FileBatch, dataset: Dataset
) -> dict[str, str]:
    """Write a dataset's valid files and return the corrupt ones as a map of path to reason.

    The corruption check runs only after a write fails, so a valid batch is read just once. A failed
    write commits no rows. Files without a header are never scanned, so they are checked up front.
    """
    table = warehouse.table(BRONZE_TABLES_BY_DATASET[dataset])
    corrupt_files = batch.without(batch.headers).damage(dataset)
    try:
        store(table, batch.without(corrupt_files), dataset)
    except Exception as error:
        if not is_read_failure(error):
            raise
        corrupt_files |= batch.without(corrupt_files).damage(dataset)
        store(table, batch.without(corrupt_files), dataset)
    return corrupt_files


def _overwrite_batch(
    note: dict, table: Table, batch: FileBatch, dataset: Dataset
) -> None:
    """Overwrite the table with the batch, saving `note` as its progress metadata.

    Each file maps to one partition, so the Parquet write needs no shuffle. A gzip file is read by
    a single task, but the resulting row groups let downstream steps read it in parallel.
    """
    table.replace(
        _with_ingested_at(batch.scan(dataset), dataset), progress=note, arranged=True
    )


def _append_batch(table: Table, batch: FileBatch, dataset: Dataset) -> None:
    if batch.paths(dataset):
        table.append(_read_with_table_columns(table, batch, dataset), arranged=True)


def _replace_batch_partitions(table: Table, batch: FileBatch, dataset: Dataset) -> None:
    if batch.paths(dataset):
        _replace_by_lineage(
            table,
            dataset,
            batch.places(dataset),
            _read_with_table_columns(table, batch, dataset),
        )


def _delete_withdrawn_records(
    warehouse: Warehouse, file_log: FileLog, pending: Delivery
) -> None:
    """Delete rows loaded from files no longer in `pending`, even if their load was never logged."""
    withdrawn_df = file_log.in_bronze().join(pending.files, "file_path", "anti")
    for batch in pending.with_files(withdrawn_df).waves():
        file_log.record(batch, WITHDRAWN, utc_now(), {})
    for dataset, spec in BRONZE_TABLES_BY_DATASET.items():
        table = warehouse.table(spec)
        lineage_columns = list(dataset.path_columns.values())
        stored_keys = (
            table.partitions()
            if dataset.quarterly
            else distinct_partitions(table.read(), lineage_columns)
        )
        if withdrawn_keys := stored_keys - pending.places(dataset):
            _replace_by_lineage(table, dataset, withdrawn_keys, table.read().limit(0))


def _replace_by_lineage(
    table: Table, dataset: Dataset, lineage_keys: Set[tuple], df: DataFrame
) -> None:
    if dataset.quarterly:
        table.replace_partitions(df, lineage_keys, arranged=True)
    else:
        table.replace_where(partition_filter(dataset.lineage_columns, lineage_keys), df)


def _read_with_table_columns(
    table: Table, batch: FileBatch, dataset: Dataset
) -> DataFrame:
    return _with_ingested_at(
        batch.scan(dataset, table.read().columns if table.exists() else ()), dataset
    )


def _with_ingested_at(df: DataFrame, dataset: Dataset) -> DataFrame:
    return df.withColumn("_ingested_at", lit(utc_now())) if dataset.quarterly else df
