"""Persistent log of the outcome of each landed file in each ingest run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterhouse.operators.survivors import dedupe_by_key
from quarterhouse.plans.tables import (
    BRONZE_TABLES_BY_DATASET,
    FILE_OUTCOMES,
    LOADED_FILES,
)
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.sources.landing import LandedFile, FileBatch
from quarterhouse.sources.local import create_local_df

SUCCESS = "SUCCESS"
DAMAGED = "DAMAGED"
WITHDRAWN = "WITHDRAWN"


class FileLog:
    """The file outcome log as of the current `run`. Runs are numbered from 1.

    A full ingest may span several runs. The bronze tables record its `first_run` when they are
    overwritten, and `loaded_files` records the same number once the ingest has finished.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.table(FILE_OUTCOMES)
        *bronze_first_runs, finished_first_run = (
            warehouse.table(spec).progress().get("first_run", 0)
            for spec in (*BRONZE_TABLES_BY_DATASET.values(), LOADED_FILES)
        )
        self.first_run = max(bronze_first_runs)
        self.run = max(self._table.progress().get("run", 0), self.first_run) + 1
        self.is_unfinished = self.first_run != finished_first_run
        self.can_resume = (
            self.is_unfinished and min(bronze_first_runs) == self.first_run
        )

    def in_bronze(self) -> DataFrame:
        """Return the `LandedFile` columns of the files currently loaded in bronze."""
        entries_df = self._warehouse.read_or_empty(FILE_OUTCOMES).where(
            col("run") >= self.first_run
        )
        changes_df = entries_df.where(col("outcome") != DAMAGED)
        latest_df = dedupe_by_key(changes_df, ["file_path"], ["run"])
        return latest_df.where(col("outcome") == SUCCESS).select(*LandedFile._fields)

    def record(
        self,
        batch: FileBatch,
        outcome: str,
        recorded_at: str,
        corrupt_files: Mapping[str, str],
    ) -> None:
        """Log `outcome` for each file in the batch, or DAMAGED with the reason for `corrupt_files`."""
        entries = [
            (*file, self.run, DAMAGED if reason else outcome, reason, recorded_at)
            for file in batch.files
            for reason in [corrupt_files.get(file.file_path)]
        ]
        if entries:
            entries_df = create_local_df(
                self._warehouse.spark, entries, FILE_OUTCOMES.schema
            )
            self._table.append(entries_df.coalesce(1), progress={"run": self.run})
