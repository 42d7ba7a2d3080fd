"""Reports on the files and rows ingested into the bronze layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    substring_index,
    when,
)

from quarterhouse.jobs.file_log import SUCCESS
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans.tables import (
    BRONZE_AUDIT,
    BRONZE_TABLES_BY_DATASET,
    FILE_OUTCOMES,
)
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.quality.profiling import row_counts
from quarterhouse.sources.landing import CALENDAR, LISTINGS, Dataset

LISTING_ID_COLUMNS = {LISTINGS: "id", CALENDAR: "listing_id"}


def audited_files(warehouse: Warehouse) -> DataFrame:
    """Return each audited file's latest status, audit count and current bronze row count."""
    audits = (
        warehouse.read(BRONZE_AUDIT)
        .groupBy("file_path", _dataset_from_path())
        .agg(
            max_by("status", "validated_at").alias("status"),
            count("*").alias("audit_rows"),
        )
    )
    return _with_bronze_row_counts(warehouse, audits)


def file_histories(warehouse: Warehouse) -> DataFrame:
    """Return each attempted file's first outcome, bronze row count and successful audit count.

    `finished_in_run` is the latest run that loaded the file, or null if none has succeeded.
    """
    last_successful_run = F.max(when(col("outcome") == SUCCESS, col("run")))
    attempted_files = (
        warehouse.read_or_empty(FILE_OUTCOMES)
        .groupBy("file_path", _dataset_from_path())
        .agg(
            min_by("outcome", "run").alias("first_outcome"),
            last_successful_run.alias("finished_in_run"),
        )
    )
    successful_audits = warehouse.read_or_empty(BRONZE_AUDIT).where(
        col("status") == SUCCESS
    )
    audit_counts = row_counts(successful_audits, ["file_path"], "audit_rows")
    file_stats = _with_bronze_row_counts(warehouse, attempted_files).join(
        audit_counts, "file_path", "left"
    )
    return file_stats.fillna({"audit_rows": 0})


def bronze_snapshot_stats(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct listings and priced rows per bronze listings and calendar snapshot."""
    bronze_df = union_strict(
        warehouse.read_or_empty(BRONZE_TABLES_BY_DATASET[dataset]).select(
            lit(dataset.name).alias("dataset"),
            col("_source_city").alias("city"),
            col("_source_quarter").alias("quarter_label"),
            col(id_column).alias("listing_id"),
            "price",
        )
        for dataset, id_column in LISTING_ID_COLUMNS.items()
    )
    return bronze_df.groupBy("dataset", "city", "quarter_label").agg(
        count("*").alias("row_count"),
        count_distinct("listing_id").alias("distinct_listings"),
        count("price").alias("priced_rows"),
    )


def _dataset_from_path() -> Column:
    return substring_index("file_path", "/", 1).alias("dataset")


def _with_bronze_row_counts(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    def count_rows_per_file(dataset: Dataset) -> DataFrame:
        lineage_columns = list(dataset.path_columns.values())
        counts = row_counts(
            warehouse.read_or_empty(BRONZE_TABLES_BY_DATASET[dataset]),
            lineage_columns,
            "bronze_rows",
        )
        return counts.select(dataset.file_path(*lineage_columns), "bronze_rows")

    bronze_counts = union_strict(map(count_rows_per_file, BRONZE_TABLES_BY_DATASET))
    return files.join(bronze_counts, "file_path", "left").fillna({"bronze_rows": 0})
