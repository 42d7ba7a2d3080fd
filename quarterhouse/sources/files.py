"""Look up file sizes, read first lines and detect corrupt files in bounded batches.

Spark plans a scan from a list of paths, so a DataFrame of file paths is processed in batches. Only
the specified files are accessed; their parent folders are never listed.
"""

from __future__ import annotations

import math
import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    unix_millis,
    url_decode,
)

from quarterhouse.operators.unions import union_strict
from quarterhouse.session import MAX_THREADS, map_in_parallel, scratch_folder
from quarterhouse.sources.folder import Folder, build_brace_glob, escape_glob
from quarterhouse.sources.local import create_local_df

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The default batch size is WAVE_FILES, or FILES_PER_CORE per core if that is larger.
WAVE_FILES = 1000
FILES_PER_CORE = 4

# A strict read fails on corrupt or missing files regardless of the session configuration.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
_TOLERANT_READ_OPTIONS = dict.fromkeys(
    [*STRICT_READ_OPTIONS, "recursiveFileLookup"], True
)

_SIZES_PER_JOB = 250
_FIRST_LINES_PER_JOB = 32


def waves(files: DataFrame, size: int | None = None) -> Iterator[list[Row]]:
    """Yield batches of at most `size` rows. An empty input yields one empty batch."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    rows = files.toLocalIterator()
    size = size or max(WAVE_FILES, FILES_PER_CORE * num_cores)
    yield list(islice(rows, size))
    while batch := list(islice(rows, size)):
        yield batch


def map_file_batches(
    files: DataFrame, action: Callable[[list[Row]], DataFrame], size: int | None = None
) -> DataFrame:
    """Apply `action` to each batch from `waves` and union the results.

    All results except the last are staged in shared scratch storage.
    """
    spark = files.sparkSession
    batches = waves(files, size)
    staging_path = None
    latest_df = action(next(batches))
    for batch in batches:
        staging_path = staging_path or scratch_folder(spark, "waves")
        latest_df.write.parquet(staging_path, mode="append")
        latest_df = action(batch)
    return (
        spark.read.schema(latest_df.schema).parquet(staging_path).union(latest_df)
        if staging_path
        else latest_df
    )


def list_files(files: DataFrame, root: str, wave_files: int | None = None) -> DataFrame:
    """Add the `size_bytes` and `modified_at` of each row's `file_path` under `root`.

    `modified_at` is in epoch milliseconds, and both columns are null for missing files. No file is
    opened. The result is computed eagerly, so later file system changes do not affect it.
    """
    spark = files.sparkSession
    folder = Folder(spark, root)
    null_bigint = lit(None).cast("bigint")
    schema = files.withColumns(
        {"size_bytes": null_bigint, "modified_at": null_bigint}
    ).schema

    def fetch_statuses(rows: Sequence[Row]) -> list[tuple]:
        # Scans skip zero-byte files, so look up any omitted paths individually.
        sizes_df = _scan_file_sizes(
            spark, folder, build_brace_glob(row.file_path for row in rows)
        )
        status_by_path = {path: status for path, *status in sizes_df.collect()}
        statuses = (
            status_by_path.get(row.file_path) or folder.status(row.file_path)
            for row in rows
        )
        return [
            (*row, *(status or (None, None))) for row, status in zip(rows, statuses)
        ]

    def build_status_df(batch: list[Row]) -> DataFrame:
        groups = _split_round_robin(batch, math.ceil(len(batch) / _SIZES_PER_JOB))
        return create_local_df(
            spark, chain(*map_in_parallel(spark, fetch_statuses, groups)), schema
        ).coalesce(1)

    return map_file_batches(files, build_status_df, wave_files)


def discover_files(spark: SparkSession, root: str, subfolder: str) -> DataFrame:
    """Return the same metadata as `list_files` for every non-empty file under `subfolder`."""
    return _scan_file_sizes(spark, Folder(spark, root), escape_glob(subfolder))


def read_first_lines(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Return the `file_path` and first non-blank `line` of the given text files under `root`.

    Files may be compressed. A file is omitted if it is blank or unreadable up to that line; later
    corruption is ignored. Each file gets its own limit because nothing else stops a scan early:
    Spark feeds a Python function its whole partition even after the function has returned.
    """
    is_non_blank = col("value").rlike(r"\S")

    def scan_first_line(path: str) -> DataFrame:
        lines_df = _scan_readable_files(
            spark, root, escape_glob(path), "text", "value string"
        )
        return (
            lines_df.where(is_non_blank)
            .coalesce(1)
            .limit(1)
            .withColumn("file_path", lit(path))
        )

    def collect_first_lines(group: Sequence[str]) -> list[Row]:
        return union_strict(map(scan_first_line, group)).collect()

    num_jobs = max(math.ceil(len(paths) / _FIRST_LINES_PER_JOB), MAX_THREADS // 2)
    results = map_in_parallel(
        spark, collect_first_lines, _split_round_robin(paths, num_jobs)
    )
    return create_local_df(spark, chain(*results), "line string, file_path string")


def damaged_files(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> dict[str, str]:
    """Map each text file in `paths` that cannot be fully read to the cause of the failure.

    One corrupt file fails a whole job, so groups of files are read in parallel and only the
    failing groups are split and retried.
    """

    def check_group(group: Sequence[str]) -> dict[str, str]:
        try:
            reader = spark.read.options(**STRICT_READ_OPTIONS, recursiveFileLookup=True)
            reader.text([escape_glob(f"{root}/{path}") for path in group]).count()
        except (PySparkException, Py4JJavaError) as error:
            if not is_read_failure(error):
                raise
            return (
                damaged_files(spark, root, group)
                if group[1:]
                else {group[0]: _extract_root_cause(error)}
            )
        return {}

    return dict(
        ChainMap(
            *map_in_parallel(spark, check_group, _split_round_robin(paths, MAX_THREADS))
        )
    )


def is_read_failure(error: Exception) -> bool:
    """Return whether `error` is an input file read failure, not a cluster or output failure."""
    return "FAILED_READ_FILE" in str(error)


def relative_path(root: Folder, url: Column) -> Column:
    """Convert a scan's percent-encoded file URL to a `file_path` relative to `root`."""
    return _strip_root_prefix(root, _percent_decode(url))


def partition_value(name: str) -> Column:
    """Extract the value of the innermost `name=value` partition folder from the `path` column."""
    value = _percent_decode(regexp_extract("path", f"(?s).*/{name}=([^/]*)/", 1))
    return nullif(value, lit("__HIVE_DEFAULT_PARTITION__")).alias(name)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _split_round_robin(items: Sequence, num_groups: int) -> list[Sequence]:
    return [items[offset::num_groups] for offset in range(min(num_groups, len(items)))]


def _scan_file_sizes(spark: SparkSession, root: Folder, pattern: str) -> DataFrame:
    return _scan_readable_files(
        spark, root.path, pattern, "binaryFile", BINARY_FILE_SCHEMA
    ).select(
        _strip_root_prefix(root, col("path")),
        col("length").alias("size_bytes"),
        unix_millis("modificationTime").alias("modified_at"),
    )


def _scan_readable_files(
    spark: SparkSession, root: str, pattern: str, file_format: str, schema: str
) -> DataFrame:
    """Scan the files matching `pattern`, skipping corrupt or missing ones."""
    try:
        return spark.read.load(
            f"{escape_glob(root)}/{pattern}",
            file_format,
            schema,
            **_TOLERANT_READ_OPTIONS,
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_local_df(spark, [], schema)


def _extract_root_cause(error: Exception) -> str:
    return [str(error).partition("\n")[0], *re.findall("Caused by: (.*)", str(error))][
        -1
    ]


def _strip_root_prefix(root: Folder, path: Column) -> Column:
    normalized_path = regexp_replace(path, r"^([^/]*:)///", "$1/")
    return substr(normalized_path, lit(len(root.uri.rstrip("/")) + 2)).alias(
        "file_path"
    )
