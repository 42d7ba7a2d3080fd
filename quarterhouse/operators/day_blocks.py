"""Bitmap encoding of daily rows to reduce shuffle volume.

Calendars repeat the same values for weeks. Rows that differ only by date are packed into one row
per 64-day block, with one bit per day. Packing is a hash aggregate, so it runs map-side and removes
any number of duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc_nulls_last,
    explode,
    floor,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    substring_index,
    try_add,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

BLOCK_COLUMN = "day_block"
DAY_BITS_COLUMN = "day_bits"
DAYS_PER_BLOCK = 64

# Number of salt buckets used to spread the rows of one entity and block across tasks.
SALT_BUCKETS = 256

# An entity with more rows than this is skewed and would overload a single task.
CROWD_ROWS = 500_000
_NUM_COUNTERS = 1 << 16


def pack(df: DataFrame, day_col: str, count_as: str | None = None) -> DataFrame:
    """Pack rows that differ only in `day_col` into one row per block.

    `day_col` holds dates or any 32-bit integers, and nulls share a null block. If given, `count_as`
    names an output column with the number of input rows per block, including duplicates.
    """
    group_cols = [name for name in df.columns if name != day_col]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    return (
        as_blocks(df, day_col)
        .groupBy(*group_cols, BLOCK_COLUMN)
        .agg(bit_or(DAY_BITS_COLUMN).alias(DAY_BITS_COLUMN), *count_aggs)
    )


def is_packed(df: DataFrame) -> bool:
    return DAY_BITS_COLUMN in df.columns


def as_days(df: DataFrame, day_col: str) -> DataFrame:
    """Return `df` as daily rows, unpacking it if needed."""
    return unpack(df, day_col) if is_packed(df) else df


def as_blocks(df: DataFrame, day_col: str) -> DataFrame:
    """Convert daily rows to single-day blocks without a shuffle. Packed input is returned as is."""
    if is_packed(df):
        return df
    day_number = (
        unix_date(day_col)
        if isinstance(df.schema[day_col].dataType, DateType)
        else col(day_col)
    )
    position = coalesce(pmod(day_number, lit(DAYS_PER_BLOCK)), lit(0))
    block = floor(day_number / DAYS_PER_BLOCK).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), position)
    return df.withColumns({BLOCK_COLUMN: block, DAY_BITS_COLUMN: bit}).drop(day_col)


def days_per_row(df: DataFrame) -> Column:
    """Return the number of days each row represents, whether or not `df` is packed."""
    return bit_count(DAY_BITS_COLUMN) if is_packed(df) else lit(1)


def unpack(blocks: DataFrame, day_col: str) -> DataFrame:
    """Explode each block into one row per day."""
    return _explode_bits(blocks, col(DAY_BITS_COLUMN), day_col).drop(
        BLOCK_COLUMN, DAY_BITS_COLUMN, "position"
    )


def unpack_sorted(
    blocks: DataFrame, day_col: str, *, numbered: bool = False
) -> DataFrame:
    """Like `unpack`, but preserve sort order so tasks need not buffer and re-sort the output.

    Spark discards ordering information after an explode but keeps it through a broadcast join, so
    this joins to the 64 bit positions. Set `numbered` if days were packed as integers, not dates.
    """
    position = col("position")
    position_range = blocks.sparkSession.range(0, DAYS_PER_BLOCK, numPartitions=1)
    positions = broadcast(
        position_range.select(col("id").cast("int").alias("position"))
    )
    day_number = col(BLOCK_COLUMN) * DAYS_PER_BLOCK + position
    return (
        blocks.join(positions, bit_get(DAY_BITS_COLUMN, position) == 1)
        .withColumn(
            day_col, day_number if numbered else date_from_unix_date(day_number)
        )
        .drop(BLOCK_COLUMN, DAY_BITS_COLUMN, "position")
    )


def unpack_spans(blocks: DataFrame, start_col: str, length_col: str) -> DataFrame:
    """Return one row per run of consecutive days. Runs never cross block boundaries."""
    start_bits = col(DAY_BITS_COLUMN).bitwiseAND(
        bitwise_not(shiftleft(DAY_BITS_COLUMN, 1))
    )
    shifted_bits = call_function(
        "shiftrightunsigned", col(DAY_BITS_COLUMN), col("position")
    )

    # Adding 1 carries through the trailing ones and clears them. Only a run of 63 ones overflows.
    incremented = coalesce(try_add(shifted_bits, lit(1)), lit(0))
    run_bits = shifted_bits.bitwiseAND(bitwise_not(incremented))
    spans = _explode_bits(blocks, start_bits, start_col).withColumn(
        length_col, bit_count(run_bits)
    )
    return spans.drop(BLOCK_COLUMN, DAY_BITS_COLUMN, "position")


def dedupe_by_day(
    blocks: DataFrame,
    entity_cols: Sequence[str],
    order: Sequence[str],
    *,
    settled: DataFrame | None = None,
    clustered: bool = False,
    tallies: Sequence[str] = (),
    tasks: int | None = None,
    crowded: bool = True,
) -> DataFrame:
    """Deduplicate by entity and day, keeping each day in the highest-ranked block by `order`.

    This is the packed equivalent of `dedupe_by_key`. Blocks are first deduplicated within salt
    buckets, leaving at most one per day in each, so a skewed entity is reduced in parallel before
    it reaches a single task. `settled` blocks, a previous output of this function, skip that stage.
    If no entity is skewed, pass `crowded=False` to skip it for all blocks, which saves a shuffle
    without changing the result.

    The result is partitioned by `entity_cols`, so per-entity windows and aggregates need no further
    shuffle. If `clustered`, it uses sorted, evenly sized range partitions suitable for writing.
    The `tallies` columns are summed into each group's highest-ranked block to preserve totals.
    `tasks` sets the partition count; by default Spark chooses it from the compressed size.
    """
    sort_order = [desc_nulls_last(name) for name in order]

    def dedupe_within(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_first = row_number().over(window) == 1
        totals = {
            name: when(is_first, F.sum(name).over(full_window)) for name in tallies
        }
        deduped = df.withColumns(
            {DAY_BITS_COLUMN: first_seen_days(partition_cols, sort_order), **totals}
        )
        return deduped.where(col(DAY_BITS_COLUMN) != 0)

    salted = blocks.withColumn("salt", pmod(F.hash(*order), lit(SALT_BUCKETS)))
    candidates = (
        dedupe_within(salted, *entity_cols, BLOCK_COLUMN, "salt").drop("salt")
        if crowded
        else blocks
    )
    if settled is not None:
        candidates = candidates.unionByName(settled.select(*candidates.columns))
    repartition = candidates.repartitionByRange if clustered else candidates.repartition
    return dedupe_within(
        repartition(tasks, *entity_cols) if tasks else repartition(*entity_cols),
        *entity_cols,
        BLOCK_COLUMN,
    )


def estimate_skew(df: DataFrame, entity_cols: Sequence[str]) -> tuple[int, bool]:
    """Return the row count and whether any entity may exceed `CROWD_ROWS`.

    Entities are hashed into a fixed number of buckets, so this reads only `entity_cols` and
    shuffles little data. False positives are possible, but false negatives are not.
    """
    bucket_counts = df.groupBy(pmod(F.hash(*entity_cols), lit(_NUM_COUNTERS))).count()
    total_rows, max_bucket_rows = bucket_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    return total_rows or 0, (max_bucket_rows or 0) > CROWD_ROWS


def first_seen_days(
    partition_cols: Sequence[Column | str], order: Sequence[Column | str]
) -> Column:
    """Return a bitmap of the block's days that no preceding block in its window partition has."""
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_bits = coalesce(bit_or(DAY_BITS_COLUMN).over(prior_window), lit(0))
    return col(DAY_BITS_COLUMN).bitwiseAND(bitwise_not(seen_bits))


def _explode_bits(blocks: DataFrame, bits: Column, day_col: str) -> DataFrame:
    """Return one row per set bit, with its `position` and the corresponding date."""
    position = col("position")
    bit_string = F.bin(bits)
    highest_bit = length(bit_string) - 1
    lowest_bit = least(length(substring_index(bit_string, "1", -1)), highest_bit)
    return (
        blocks.withColumn("position", explode(sequence(lowest_bit, highest_bit)))
        .where(bit_get(bits, position) == 1)
        .withColumn(
            day_col, date_from_unix_date(col(BLOCK_COLUMN) * DAYS_PER_BLOCK + position)
        )
    )
