"""Session configuration, shared scratch storage and concurrent Spark job submission."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarterhouse.sources.folder import Folder
from quarterhouse.sources.local import create_local_df

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Merges and streams run the same plans repeatedly; these settings let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

WORKLOAD_SETTINGS = {
    # A calendar row takes about two bytes, so the default minimum partition size would put two
    # million rows on one core. These lower only the minimum; large inputs are unaffected.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Per-listing groups quickly fill the small first-level hash map, making later probes wasteful.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Without this, a task sorts all its rows by partition even if they all go to the same one.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Listings never expire from streaming state, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# For writes that pack daily rows into blocks, sort the blocks and then unpack them.
SORTED_WRITE_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Spark would eliminate the block sort before the unpacking join and sort the daily rows.
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.EliminateSorts",
    # A task that hits the open writer limit would re-sort its remaining rows by partition only.
    "spark.sql.maxConcurrentOutputFileWriters": "0",
}

# For direct file-to-file copies, where Spark would otherwise sort the rows by partition first.
CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# A row group is the smallest unit a task can read or skip. A byte limit would yield one per file.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "500000"}

# Calendar rows compress so well that a partition of the default byte size does not fit in memory.
ROWS_PER_TASK = 2_000_000

MAX_THREADS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for the warehouse. Jobs and reports never modify a session's config.

    `settings` override all defaults. Cluster configuration also overrides `WORKLOAD_SETTINGS`.
    """
    builder = SparkSession.builder.appName("quarterhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in WORKLOAD_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the configuration of `spark`, overridden by `settings`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave application-level configs on a session; they cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind `df` to a cloned session so that `settings` apply to it without affecting other jobs."""
    return create_local_df(
        clone_session(df.sparkSession, settings), [], df.schema
    ).union(df)


def clone_session_with_task_per_file(spark: SparkSession) -> SparkSession:
    """Return a cloned session whose scans never combine files or file splits into one task."""
    return clone_session(
        spark, {**CONCURRENT_WRITE_SETTINGS, "spark.sql.files.openCostInBytes": "64g"}
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count for sorting or grouping `df`: one per core, or more if needed."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / ROWS_PER_TASK))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that all executors share and that is deleted on application exit.

    The folder is created under `spark.checkpoint.dir`, which is optional only in local mode.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root).make_temporary(f"quarterhouse-{purpose}")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Truncate lineage by writing `df` to shared scratch storage, where it survives executor loss.

    Pass a low-cardinality column as `partition_by` if the result is read one value at a time.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def map_in_parallel(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to each item in a thread pool so that their Spark jobs run concurrently.

    All calls finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], R]) -> list[R]:
    """Run independent steps with `map_in_parallel` and return their results in order."""
    return map_in_parallel(spark, lambda step: step(), steps)
