"""Identically bucketed copies of both fact tables, for shuffle-free listing-to-calendar joins.

The fact tables are laid out by snapshot, which suits refreshes, so a report that joins them must
first shuffle by listing. When such reports run far more often than the facts change, it is cheaper
to do that shuffle once. A copy is tied to specific versions of the fact tables and is ignored as
soon as either is written again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.plans.tables import (
    FACT_CALENDAR_AVAILABILITY,
    FACT_SPECS,
    SNAPSHOT_KEY,
    TableSpec,
)
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import (
    PARQUET_OPTIONS,
    map_in_parallel,
    estimate_num_partitions,
)
from quarterhouse.sources.folder import Folder

# A listing has at most one row per day in a snapshot, so this key does not skew the buckets.
BUCKET_KEY = (*SNAPSHOT_KEY, "listing_id")


def bucket_facts(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Copy both fact tables into `buckets` files each, unless an up-to-date copy already exists.

    Defaults to one bucket per core, or more if needed for a task to sort a bucket in memory.
    Neither copy is visible to readers until both are complete.
    """
    spark = warehouse.spark
    folder = _folder(warehouse)
    manifest_name = _manifest_name(warehouse)
    if folder.exists(manifest_name):
        return
    if buckets is None:
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(
            estimate_num_partitions(warehouse.read(FACT_CALENDAR_AVAILABILITY)),
            max_buckets,
        )
    copy_dir = f"copy-{uuid.uuid4().hex}"

    def write_bucketed(spec: TableSpec) -> None:
        writer = warehouse.read(spec).repartition(buckets, *BUCKET_KEY).write
        writer = writer.bucketBy(buckets, *BUCKET_KEY).sortBy(*BUCKET_KEY)
        with _temp_external_table(spark) as table_name:
            path = f"{folder.uri}/{copy_dir}/{spec.name}"
            writer.options(**PARQUET_OPTIONS).saveAsTable(
                table_name, "parquet", path=path
            )

    map_in_parallel(spark, write_bucketed, FACT_SPECS)
    folder.write_line(manifest_name, json.dumps({"copy": copy_dir, "buckets": buckets}))


def bucketed_facts(warehouse: Warehouse) -> list[DataFrame] | None:
    """Read the bucketed calendar and listing facts, or return None if no copy is up to date."""
    spark = warehouse.spark
    folder = _folder(warehouse)
    manifest = _read_current_manifest(warehouse)

    def read_bucketed(spec: TableSpec) -> DataFrame:
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(BUCKET_KEY)}) INTO {manifest['buckets']} BUCKETS"
        )
        with _temp_external_table(spark) as table_name:
            ddl = f"CREATE TABLE {table_name} ({spec.schema}) USING parquet {bucket_clause} LOCATION {{at}}"
            spark.sql(ddl, at=f"{folder.uri}/{manifest['copy']}/{spec.name}")
            return spark.table(table_name)

    return list(map(read_bucketed, FACT_SPECS)) if manifest else None


def outdated_copies(warehouse: Warehouse) -> list[str]:
    """List the paths of completed copies that no longer match the fact table versions."""
    folder = _folder(warehouse)
    stale_manifests = set(folder.glob("*.json")) - {_manifest_name(warehouse)}
    return sorted(
        f"{folder.path}/{json.loads(folder.read_line(name))['copy']}"
        for name in stale_manifests
    )


def _folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.path}/gold/bucketed_facts")


def _manifest_name(warehouse: Warehouse) -> str:
    return (
        "-".join(str(warehouse.table(spec).version()) for spec in FACT_SPECS) + ".json"
    )


def _read_current_manifest(warehouse: Warehouse) -> dict | None:
    folder = _folder(warehouse)
    manifest_name = _manifest_name(warehouse)
    return (
        json.loads(folder.read_line(manifest_name))
        if folder.exists(manifest_name)
        else None
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, then drop the table on exit, leaving its files in place.

    Spark only supports bucketing through catalog tables.
    """
    table_name = f"quarterhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
