"""The snapshots affected by a load, which are the only ones an incremental job must process."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from quarterhouse.operators.slices import partition_filter, distinct_partitions
from quarterhouse.plans.tables import SNAPSHOT_KEY


@dataclass(frozen=True)
class SnapshotSet:
    """A set of (city, quarter) pairs with matching partition pruning filters."""

    pairs: frozenset[tuple[str, str]] = frozenset()

    @classmethod
    def of(cls, df: DataFrame) -> SnapshotSet:
        return cls(frozenset(distinct_partitions(df, SNAPSHOT_KEY)))

    @cached_property
    def rows(self) -> Column:
        """A predicate that matches rows in these snapshots."""
        return partition_filter(SNAPSHOT_KEY, self.pairs)

    @cached_property
    def city_rows(self) -> Column:
        """A predicate that matches rows for these snapshots' cities, in any quarter."""
        return partition_filter(["city"], self.cities)

    @cached_property
    def cities(self) -> set[tuple[str]]:
        """The partition values for these snapshots in a table partitioned by city."""
        return {(city,) for city, _ in self.pairs}

    @property
    def quarters(self) -> set[str]:
        return {quarter for _, quarter in self.pairs}

    def __or__(self, other: SnapshotSet) -> SnapshotSet:
        return SnapshotSet(self.pairs | other.pairs)

    def __sub__(self, other: SnapshotSet) -> SnapshotSet:
        return SnapshotSet(self.pairs - other.pairs)

    def __bool__(self) -> bool:
        return bool(self.pairs)

    def where(self, predicate: Callable[[str, str], bool]) -> SnapshotSet:
        """Return the snapshots whose city and quarter satisfy `predicate`."""
        return SnapshotSet(frozenset(pair for pair in self.pairs if predicate(*pair)))
