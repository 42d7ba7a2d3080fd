"""Read and write the tables of all layers under a single warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.plans.snapshots import SnapshotSet
from quarterhouse.plans.tables import ALL_SPECS, SILVER_LISTINGS, TableSpec
from quarterhouse.session import scratch_folder
from quarterhouse.sources.folder import Folder
from quarterhouse.sources.history_table import HistoryTable
from quarterhouse.sources.local import create_local_df
from quarterhouse.sources.table import Table

# Progress metadata key on silver listings that records the oldest retained quarter.
OLDEST_QUARTER = "oldest_quarter"


class Warehouse:
    """Access to the tables under `path`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else scratch_folder(spark, "warehouse")

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.path}/{spec.layer}/{spec.name}"
        if spec.keeps_closed_apart:
            return HistoryTable(self.spark, path, spec.key)
        return Table(self.spark, path, spec.partition_by)

    def oldest_quarter(self) -> str:
        """Return the oldest retained quarter, or an empty string if no retention cutoff is set."""
        return self.table(SILVER_LISTINGS).progress().get(OLDEST_QUARTER, "")

    def tables(self) -> list[Table]:
        """List all existing tables, including the intermediate tables of streams."""
        stream_warehouses = map(
            self.stream_tables, Folder(self.spark, f"{self.path}/streams").glob("*")
        )
        candidates = (
            warehouse.table(spec)
            for warehouse in (self, *stream_warehouses)
            for spec in ALL_SPECS
        )
        return [table for table in candidates if table.exists()]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_if_stored(self, spec: TableSpec) -> DataFrame | None:
        table = self.table(spec)
        return table.read() if table.exists() else None

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it is missing.

        Intended for merge targets, which do not exist until the first merge.
        """
        existing_df = self.read_if_stored(spec)
        return (
            create_local_df(self.spark, [], spec.schema)
            if existing_df is None
            else existing_df
        )

    def store(
        self, spec: TableSpec, rows: DataFrame, *, arranged: bool = False
    ) -> DataFrame:
        """Overwrite a table with `rows` and return a DataFrame that reads it back."""
        table = self.table(spec)
        table.replace(spec.conform(rows), arranged=arranged)
        return table.read()

    def store_snapshots(
        self,
        spec: TableSpec,
        snapshots: SnapshotSet,
        rows: DataFrame,
        *,
        arranged: bool = False,
    ) -> None:
        """Insert or overwrite `snapshots` with `rows` in a table partitioned by city.

        Appends if all snapshots are new, and otherwise rewrites the affected city partitions.
        """
        table = self.table(spec)
        existing_df = self.read_if_stored(spec)
        if (
            existing_df is None
            or not SnapshotSet.of(existing_df.where(snapshots.rows)).pairs
        ):
            table.append(rows, arranged=arranged)
        else:
            merged_df = rows.unionByName(
                existing_df.where(snapshots.city_rows & ~snapshots.rows)
            )
            table.replace_partitions(merged_df, snapshots.cities, arranged=arranged)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables it tracks."""
        return f"{self.path}/streams/{stream_name}/checkpoint"

    def stream_tables(self, stream_name: str) -> Warehouse:
        """Return the nested warehouse that holds a stream's private intermediate tables."""
        return Warehouse(self.spark, f"{self.path}/streams/{stream_name}")
