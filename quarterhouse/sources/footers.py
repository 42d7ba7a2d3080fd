"""Read statistics for one column from Parquet footers without scanning any rows."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# The footer key under which Spark stores a file's schema, including column metadata.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_SORTED_METADATA_KEY = "sorted_in_file"

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def sort_for_write(
    df: DataFrame, partition_by: Sequence[str], key: str, *secondary_keys: str
) -> DataFrame:
    """Sort within partitions before a write and mark `key` as sorted in the footer metadata.

    Parquet's built-in statistics record a file's key range, but not its sort order.
    """
    sort_columns = dict.fromkeys([*partition_by, key, *secondary_keys])
    return mark_as_sorted(df, key).sortWithinPartitions(*sort_columns)


def mark_as_sorted(df: DataFrame, key: str) -> DataFrame:
    """Mark `key` as sorted, like `sort_for_write`, when partitions are already sorted by it."""
    return df.withMetadata(key, {_SORTED_METADATA_KEY: True})


def read_footers(files_df: DataFrame, key_field: StructField) -> DataFrame:
    """Add `row_count`, the key range (`least`, `greatest`) and `is_sorted` for each `path`.

    Tasks fetch only the footer of each file, using Arrow. `is_sorted` is true if the file was
    written with `sort_for_write` and its key range is known, and null otherwise. All four are null
    for a file that Arrow cannot open, such as one on a file system configured only for Hadoop.
    """
    stats_schema = (
        StructType().add("row_count", "long").add("least", key_field.dataType)
    )
    stats_schema = stats_schema.add("greatest", key_field.dataType).add(
        "is_sorted", "boolean"
    )
    key_name = key_field.name
    arrow_type = to_arrow_type(stats_schema)

    def extract_stats(footer: pq.FileMetaData) -> tuple:
        key_index = footer.schema.names.index(key_name)
        row_groups = (footer.row_group(index) for index in range(footer.num_row_groups))
        chunk_stats = [
            row_group.column(key_index).statistics for row_group in row_groups
        ]
        if not all(
            stats and (stats.has_min_max or not stats.num_values)
            for stats in chunk_stats
        ):
            return footer.num_rows, None, None, None
        bounds = [
            bound
            for stats in chunk_stats
            if stats.has_min_max
            for bound in (stats.min, stats.max)
        ]
        fields = json.loads(footer.metadata[_SPARK_SCHEMA_KEY])["fields"]
        is_sorted = next(
            field["metadata"].get(_SORTED_METADATA_KEY)
            for field in fields
            if field["name"] == key_name
        )
        return (
            footer.num_rows,
            min(bounds, default=None),
            max(bounds, default=None),
            is_sorted,
        )

    def read_stats_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_filesystem = cache(lambda root_uri: FileSystem.from_uri(root_uri))

        def read_file_stats(url: str) -> tuple | None:
            scheme, host, *_ = urlsplit(url)
            path = url.partition(":")[2].removeprefix(f"//{host}")
            try:
                fs, root = get_filesystem(
                    f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}/"
                )
                return extract_stats(
                    pq.read_metadata(root.rstrip("/") + path, filesystem=fs)
                )
            except (OSError, ValueError, KeyError, pa.ArrowException):
                return None

        for paths in batches:
            yield pa.array(map(read_file_stats, paths.to_pylist()), arrow_type)

    # Rebalance: a file listing has one task per few large files, but a task can read hundreds of
    # footers.
    footer_stats = arrow_udf(read_stats_batches, stats_schema).asNondeterministic()(
        "path"
    )
    return (
        files_df.hint("rebalance")
        .withColumn("footer", footer_stats)
        .select(*files_df.columns, "footer.*")
    )
