"""Parquet tables with atomic commits that stay consistent if a job fails mid-write.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write
goes to a new folder and commits a numbered, one-line marker listing the table's active folders.
Readers use the latest commit marker and never see uncommitted writes.
A table supports one writer at a time. Nothing is deleted; see `Table.superseded_folders`.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, count
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quarterhouse.functions.flags import holds
from quarterhouse.operators.unions import union_allow_missing
from quarterhouse.session import PARQUET_OPTIONS, map_in_parallel
from quarterhouse.sources.files import BINARY_FILE_SCHEMA, partition_value
from quarterhouse.sources.folder import Folder, escape_glob, partition_values
from quarterhouse.sources.local import create_local_df

# Parquet readers skip names with a leading underscore and fail on the notice file. Reading the
# table's path directly therefore raises an error instead of mixing current and superseded rows.
WRITES = "_writes"
MARKERS = "_markers"
NOTICE = "read-this-table-through-quarterhouse.txt"

_watchers: WeakKeyDictionary[SparkContext, dict[Hashable, tuple]] = WeakKeyDictionary()


@dataclass(frozen=True)
class _CommitMarker:
    folders: list[str]
    schema: dict
    progress: dict


class Table:
    """A versioned Parquet table at `path`, partitioned by the `partition_by` columns.

    Write methods take two options. `progress` is metadata, such as the quarters merged so far,
    that is committed atomically with the rows. `arranged` skips a shuffle when the DataFrame is
    already partitioned to match the desired file layout.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._folder.exists(_marker_name(1))

    def watch(self, name: Hashable, callback: Callable[[], object]) -> None:
        """Run `callback` after this application commits to the table, until `name` is reused."""
        _watchers.setdefault(self.spark.sparkContext, {})[name] = (
            self._folder.uri,
            callback,
        )

    def version(self) -> int:
        """Return the latest commit number. Markers are consecutive, allowing exponential search."""

        def is_uncommitted(commit_number: int) -> bool:
            return not self._folder.exists(_marker_name(commit_number))

        upper_bound = next(
            1 << power for power in count() if is_uncommitted(1 << power)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def progress(self) -> dict:
        """Return the progress metadata of all commits, with later values taking precedence."""
        marker = self._marker()
        return marker.progress if marker else {}

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        return self._scan(self._marker())

    def files(self) -> DataFrame:
        """Return each data file's partition values, as strings, and its `path`."""
        files_df = self._scan(
            self._marker(), "binaryFile", StructType.fromDDL(BINARY_FILE_SCHEMA)
        )
        return files_df.select(*map(partition_value, self.partition_by), "path")

    def partitions(self) -> set[tuple[str, ...]]:
        folders = self._marker().folders if self.exists() else ()
        return set(map(_parse_partition, chain(*map(self._partition_folders, folders))))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance so each small partition goes to one task and Spark can split large ones."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def replace(
        self, df: DataFrame, *, progress: Mapping | None = None, arranged: bool = False
    ) -> None:
        """Overwrite the whole table, schema included. `df` may be read from the table itself."""
        version = self._write(df, arranged)
        self._publish(version, [version], df.schema, progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[tuple[str, ...]] = (),
        *,
        progress: Mapping | None = None,
        arranged: bool = False,
        beside: Sequence[DataFrame] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, keeping the files of all other partitions.

        Any listed `partitions` are also overwritten, and are cleared if `df` has no rows for them.
        DataFrames in `beside` are treated as part of `df` but written by separate jobs, since a
        union would hide their sort order from Spark.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        previous_marker = self._marker()
        versions = map_in_parallel(
            self.spark, partial(self._write, arranged=arranged), [df, *beside]
        )
        written_folders = {
            version: self._partition_folders(version) for version in versions
        }
        replaced_partitions = {
            *partitions,
            *map(_parse_partition, chain(*written_folders.values())),
        }
        affected_prefixes = {
            partition[:depth]
            for partition in replaced_partitions
            for depth in range(len(partition) + 1)
        }
        folders = [version for version in versions if written_folders[version]]
        for folder in previous_marker.folders if previous_marker else ():
            folders += self._untouched(folder, affected_prefixes)
        earliest_version = min(versions, key=_parse_write_number)
        self._publish(
            earliest_version,
            folders,
            _merge_schemas(previous_marker, df.schema),
            progress,
        )

    def replace_where(
        self, condition: Column, df: DataFrame, *, progress: Mapping | None = None
    ) -> None:
        """Rewrite the table, replacing the rows that match `condition` with `df`."""
        if self.exists():
            df = union_allow_missing([self.read().where(~holds(condition)), df])
        self.replace(df, progress=progress)

    def append(
        self, df: DataFrame, *, progress: Mapping | None = None, arranged: bool = False
    ) -> None:
        """Append `df` without deduplicating by key."""
        previous_marker = self._marker()
        version = self._write(df, arranged)
        folders = [*(previous_marker.folders if previous_marker else ()), version]
        self._publish(
            version, folders, _merge_schemas(previous_marker, df.schema), progress
        )

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or aborted writes that the latest commit does not reference.

        A retention policy can expire them once queries on older versions have finished.
        """
        marker = self._marker()
        if marker is None:
            return []
        active_folders = {
            leaf
            for folder in marker.folders
            for leaf in self._partition_folders(folder)
        }
        active_versions = {folder.partition("/")[0] for folder in active_folders}
        latest_commit, folders = self.version(), []
        for version in self._glob("write=*"):
            if _parse_write_number(version) <= latest_commit:
                folders += (
                    self._partition_folders(version)
                    if version in active_versions
                    else [version]
                )
        return sorted(
            f"{self.path}/{WRITES}/{folder}"
            for folder in folders
            if folder not in active_folders
        )

    def _scan(
        self,
        marker: _CommitMarker | None,
        file_format: str = "parquet",
        schema: StructType | None = None,
    ) -> DataFrame:
        if marker is None:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        schema = schema or StructType.fromJson(marker.schema)
        if not marker.folders:
            return create_local_df(self.spark, [], schema)
        base_path = f"{self.path}/{WRITES}"
        folders = [escape_glob(f"{base_path}/{folder}") for folder in marker.folders]
        return self.spark.read.load(
            folders, file_format, schema, basePath=base_path
        ).to(schema.toNullable())

    def _marker(self, commit_number: int | None = None) -> _CommitMarker | None:
        commit_number = self.version() if commit_number is None else commit_number
        if not commit_number:
            return None
        return _CommitMarker(
            **json.loads(self._folder.read_line(_marker_name(commit_number)))
        )

    def _glob(self, pattern: str) -> list[str]:
        return [
            name.partition("/")[2] for name in self._folder.glob(f"{WRITES}/{pattern}")
        ]

    def _partition_folders(self, folder: str) -> list[str]:
        """List the leaf partition folders under `folder`, or `folder` itself if it is a leaf."""
        partition_globs = [
            f"{column}=*" for column in self.partition_by[folder.count("/") :]
        ]
        return (
            self._glob("/".join([escape_glob(folder), *partition_globs]))
            if partition_globs
            else [folder]
        )

    def _untouched(
        self, folder: str, affected_prefixes: set[tuple[str, ...]]
    ) -> list[str]:
        """List the topmost folders at or under `folder` that contain no affected partition."""
        depth = folder.count("/")
        if _parse_partition(folder) not in affected_prefixes:
            return [folder]
        if depth == len(self.partition_by):
            return []
        subfolders = self._glob(f"{escape_glob(folder)}/{self.partition_by[depth]}=*")
        retained_folders = [
            path
            for subfolder in subfolders
            for path in self._untouched(subfolder, affected_prefixes)
        ]
        return (
            [folder]
            if subfolders and retained_folders == subfolders
            else retained_folders
        )

    def _write(self, df: DataFrame, arranged: bool) -> str:
        version = f"write={self.version() + 1}-{uuid.uuid4().hex[:12]}"
        writer = (df if arranged else self.arrange(df)).write.options(**PARQUET_OPTIONS)
        path = f"{self.path}/{WRITES}/{version}"
        writer.parquet(path, partitionBy=list(self.partition_by) or None)
        return version

    def _publish(
        self,
        version: str,
        folders: list[str],
        schema: StructType,
        progress: Mapping | None,
    ) -> None:
        """Commit a write. Fails if another writer has committed since this write began."""
        commit_number = _parse_write_number(version)
        previous_marker = self._marker(commit_number - 1)
        if not previous_marker and not self._folder.exists(NOTICE):
            self._folder.write_line(
                NOTICE, f"The last of {MARKERS} names the current {WRITES}."
            )
        merged_progress = {
            **(previous_marker.progress if previous_marker else {}),
            **(progress or {}),
        }
        # Strip column metadata: it describes one write's files and must not propagate downstream.
        stripped_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        marker = _CommitMarker(folders, stripped_schema.jsonValue(), merged_progress)
        self._folder.write_line(_marker_name(commit_number), json.dumps(asdict(marker)))
        for uri, callback in list(_watchers.get(self.spark.sparkContext, {}).values()):
            if uri == self._folder.uri:
                callback()


def _marker_name(commit_number: int) -> str:
    return f"{MARKERS}/{commit_number}.json"


def _parse_write_number(version: str) -> int:
    return int(version.removeprefix("write=").partition("-")[0])


def _parse_partition(folder: str) -> tuple[str, ...]:
    return partition_values(folder.partition("/")[2])


def _merge_schemas(
    previous_marker: _CommitMarker | None, schema: StructType
) -> StructType:
    """Add new columns from `schema` to the stored schema; older files read them as null."""
    if previous_marker is None:
        return schema
    stored_schema = StructType.fromJson(previous_marker.schema)
    for field in schema:
        if field.name not in stored_schema.names:
            stored_schema.add(field)
        elif stored_schema[field.name].dataType != field.dataType:
            raise TypeError(
                f"Column {field.name} is stored as {stored_schema[field.name].dataType}"
            )
    return stored_schema
