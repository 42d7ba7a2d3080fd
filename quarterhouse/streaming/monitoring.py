"""Volume and data quality metrics for incoming calendar rows, in daily ingestion-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lpad,
    overlay,
    replace,
)
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.functions.parsing import parse_utc_time
from quarterhouse.operators.slices import partition_filter_from_rows
from quarterhouse.operators.survivors import upsert, semi_join_on_key
from quarterhouse.plans.silver import parse_calendar
from quarterhouse.plans.tables import BRONZE_CALENDAR, LIVE_INGEST_QUALITY
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.quality.deliveries import calendar_checks
from quarterhouse.session import cached
from quarterhouse.streaming.batches import start_foreach_batch


def start_ingest_quality(
    bronze_calendar: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Publish check failure counts per city and UTC ingestion date after each micro-batch.

    The state is one small row per window, and a batch rewrites only the affected date partitions.
    Counts include the rows already in the bronze calendar table when the stream first starts.
    """
    spec = LIVE_INGEST_QUALITY
    key = LIVE_INGEST_QUALITY.key
    table = warehouse.table(spec)
    state = warehouse.stream_tables(spec.name)
    has_window_date = isnotnull("window_date")
    if not state.table(spec).exists():
        baseline_df = _aggregate_windows(
            warehouse.read_or_empty(BRONZE_CALENDAR)
        ).where(has_window_date)
        state.store(spec, warehouse.store(spec, baseline_df))

    def upsert_metrics(batch_df: DataFrame) -> None:
        with cached(batch_df.where(has_window_date)) as streamed_df:
            partition_filter = partition_filter_from_rows(
                streamed_df, spec.partition_by
            )
            partial_counts_df = semi_join_on_key(
                state.read(spec).where(partition_filter), streamed_df, key
            ).unionByName(streamed_df)
            updates_df = partial_counts_df.groupBy(*key).agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("total_rows", *calendar_checks())
                ),
                F.min("oldest_quarter").alias("oldest_quarter"),
            )
            table.replace_partitions(
                upsert(table.read().where(partition_filter), updates_df, key)
            )

    return start_foreach_batch(
        _aggregate_windows(bronze_calendar),
        warehouse,
        spec.name,
        upsert_metrics,
        interval,
    )


def _aggregate_windows(bronze_calendar: DataFrame) -> DataFrame:
    """Aggregate quality metrics by UTC ingestion date and city.

    Quarters are compared as integers because `min` on a string would make Spark sort all rows.
    """
    ingestion_date = parse_utc_time(col("_ingested_at")).cast("date")
    min_quarter = F.min(replace("quarter_label", lit("-Q")).try_cast("int"))
    min_quarter_label = overlay(
        lpad(min_quarter.cast("string"), 5, "0"), lit("-Q"), 5, 0
    )
    return (
        parse_calendar(bronze_calendar)
        .groupBy(ingestion_date.alias("window_date"), "city")
        .agg(
            count("*").alias("total_rows"),
            *(
                count_if(fails_check).alias(name)
                for name, fails_check in calendar_checks().items()
            ),
            min_quarter_label.alias("oldest_quarter"),
        )
    )
