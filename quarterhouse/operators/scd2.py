"""Slowly changing dimension (SCD) Type 2 operators for quarterly snapshots.

A history has one row per entity version, valid from `START` (inclusive) to `END_QUARTER_COLUMN`
(exclusive). An entity's first snapshot opens a version. A later snapshot closes it and opens a new
one if a tracked column differs from the stored version. An entity missing from a snapshot keeps its
current version. Null keys never match, so each such row opens a version that stays current.

Snapshots must have one row per key and quarter. This bounds the rows per key by the number of
quarters, which prevents skew in every aggregation, window and join in this module.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from quarterhouse.functions.flags import holds

QUARTER_COLUMN = "quarter_label"
START = "effective_start_quarter"
END_QUARTER_COLUMN = "effective_end_quarter"
IS_CURRENT_COLUMN = "is_current"


@dataclass(frozen=True)
class Dimension:
    """The business key and tracked columns of an SCD Type 2 dimension.

    A transition to or from null counts as a change only if `null_safe` is set. Source feeds often
    leave a field blank for one quarter, and by default that does not open a new version.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    null_safe: bool = False

    def differs(self, stored: Column, incoming: Column) -> Column:
        """Return a condition that is true when the two structs differ in any tracked column."""
        pairs = [(stored[name], incoming[name]) for name in self.tracked]
        changes = [
            ~old.eqNullSafe(new) if self.null_safe else old != new for old, new in pairs
        ]
        return holds(reduce(operator.or_, changes))


def build_history(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the full history across all quarters in a single shuffle.

    Each snapshot is compared with the stored version rather than the previous snapshot, so
    `true, null, false` is a change. This requires a fold over the entity's quarters, not a `lag`.
    """
    has_null_key = reduce(operator.or_, [isnull(name) for name in dimension.key])
    timelines = snapshots.groupBy(
        *dimension.key, when(has_null_key, col(QUARTER_COLUMN))
    ).agg(
        sort_array(collect_list(struct(QUARTER_COLUMN, *dimension.tracked))).alias(
            "timeline"
        )
    )

    def append_if_changed(acc: Column, snapshot: Column) -> Column:
        changed = dimension.differs(element_at(acc, -1), snapshot)
        return when(changed, array_append(acc, snapshot)).otherwise(acc)

    change_records = aggregate("timeline", F.slice("timeline", 1, 1), append_if_changed)
    versions = timelines.select(*dimension.key, change_records.alias("openers")).select(
        "*", posexplode("openers").alias("number", "opener")
    )
    end = get("openers", col("number") + 1)[QUARTER_COLUMN]
    record = col("opener")
    return versions.select(
        *dimension.key, *_version(dimension, record, record[QUARTER_COLUMN], end)
    )


def init_history(snapshot: DataFrame, dimension: Dimension, quarter: str) -> DataFrame:
    """Initialize a history from its first snapshot."""
    values = struct(*dimension.tracked)
    return snapshot.select(*dimension.key, *_version(dimension, values, lit(quarter)))


def detect_changes(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Full outer join the current versions (`stored`) with one quarter's rows (`arrived`).

    The `outcome` column is NEW, CHANGED, UNCHANGED or ABSENT.
    """
    stored = col("stored")
    incoming = col("arrived")
    current_df = history.where(IS_CURRENT_COLUMN).select(
        *dimension.key, struct(START, *dimension.tracked).alias("stored")
    )
    incoming_df = snapshot.select(
        *dimension.key, struct(*dimension.tracked).alias("arrived")
    )
    outcome = (
        when(stored.isNull(), "NEW")
        .when(incoming.isNull(), "ABSENT")
        .when(dimension.differs(stored, incoming), "CHANGED")
        .otherwise("UNCHANGED")
    )
    return current_df.join(incoming_df, list(dimension.key), "full").withColumn(
        "outcome", outcome
    )


def not_closed_before(quarter: str) -> Column:
    """Match versions not closed before `quarter`, which that or a later quarter may change."""
    return isnull(END_QUARTER_COLUMN) | (col(END_QUARTER_COLUMN) >= quarter)


def replay(
    history: DataFrame, snapshots: DataFrame, dimension: Dimension, quarter: str
) -> DataFrame:
    """Rebuild the history from `quarter` onward, given all `snapshots` for that period.

    The version that was current before `quarter` seeds each entity's history, so earlier snapshots
    are not needed and any number of quarters takes a single shuffle.
    """
    prior_history = roll_back_history(history, quarter)
    seed_df = (
        prior_history.where(IS_CURRENT_COLUMN)
        .withColumnRenamed(START, QUARTER_COLUMN)
        .select(*snapshots.columns)
    )
    replayed = build_history(snapshots.unionByName(seed_df), dimension)
    return replayed.unionByName(prior_history.where(~col(IS_CURRENT_COLUMN)))


def roll_back_history(history: DataFrame, quarter: str) -> DataFrame:
    """Return the history as it was before `quarter` and all later quarters were applied."""
    end = when(col(END_QUARTER_COLUMN) < quarter, col(END_QUARTER_COLUMN))
    return history.where(col(START) < quarter).withColumns(
        {END_QUARTER_COLUMN: end, IS_CURRENT_COLUMN: end.isNull()}
    )


def apply_snapshot(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, quarter: str
) -> DataFrame:
    """Merge one quarter's snapshot into the history, closing and opening versions in one join.

    Any earlier run for the quarter is rolled back first, so the merge is idempotent and a rerun
    with corrected rows leaves no zero-length version. Closed versions pass through without a
    shuffle. If a version starts after `quarter`, evaluating the result raises an error: use
    `build_history` for late-arriving snapshots.
    """
    error_message = concat(
        lit(f"{quarter} is too old for a history that holds "), START
    )
    start = when(col(START) > quarter, raise_error(error_message)).otherwise(col(START))
    history = roll_back_history(history.withColumn(START, start), quarter)
    stored = col("stored")
    outcome = col("outcome")
    existing_version = _version(
        dimension, stored, stored[START], when(outcome == "CHANGED", quarter)
    )
    new_version = _version(dimension, col("arrived"), lit(quarter))
    versions = array(
        when(outcome != "NEW", struct(*existing_version)),
        when(outcome.isin("NEW", "CHANGED"), struct(*new_version)),
    )
    merged = detect_changes(history, snapshot, dimension).select(
        *dimension.key, inline(versions)
    )
    return merged.where(isnotnull(START)).unionByName(
        history.where(~col(IS_CURRENT_COLUMN))
    )


def version_pairs(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Join each closed version (`earlier`) to its entity's single current version (`later`)."""
    version = struct(START, *dimension.tracked)
    closed_df = history.where(~col(IS_CURRENT_COLUMN)).select(
        *dimension.key, version.alias("earlier")
    )
    current_df = history.where(IS_CURRENT_COLUMN).select(
        *dimension.key, version.alias("later")
    )
    return closed_df.join(current_df, list(dimension.key))


def join_as_of(
    df: DataFrame, history: DataFrame, dimension: Dimension, how: str = "inner"
) -> DataFrame:
    """Point-in-time join each row to the version valid in its quarter, as the struct `version`.

    Aggregate `df` to one row per key and quarter first to avoid hot keys.
    """
    version = col("version")
    versions = history.select(struct(*history.columns).alias("version"))
    join_conditions = [
        *(col(name) == version[name] for name in dimension.key),
        version[START] <= col(QUARTER_COLUMN),
        version[END_QUARTER_COLUMN].isNull()
        | (col(QUARTER_COLUMN) < version[END_QUARTER_COLUMN]),
    ]
    return df.join(versions, join_conditions, how)


def _version(
    dimension: Dimension, values: Column, start: Column, end: Column | None = None
) -> list[Column]:
    """Build the non-key columns of a history row."""
    end = lit(None).cast("string") if end is None else end
    tracked = [values[name].alias(name) for name in dimension.tracked]
    return [
        *tracked,
        start.alias(START),
        end.alias(END_QUARTER_COLUMN),
        end.isNull().alias(IS_CURRENT_COLUMN),
    ]
