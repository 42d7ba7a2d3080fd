"""An SCD Type 2 history table that avoids rewriting closed versions.

History grows without bound, but a snapshot can only change its own city's versions that were open
at the start of its quarter. Merges therefore partition versions by city and by `PART`: one
partition for open versions and one for each quarter in which versions were closed. A full rewrite,
such as compaction, puts all versions in one mixed partition so that they can be clustered together.
Later merges retain that partition, and reads filter out its superseded rows. The partitioning is
hidden from readers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence, Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quarterhouse.functions.flags import holds
from quarterhouse.operators.scd2 import END_QUARTER_COLUMN, not_closed_before
from quarterhouse.sources.footers import sort_for_write
from quarterhouse.sources.table import Table

PART, CITY = "closed_in", "of_city"
OPEN, MIXED = "none", "any"

# Progress entry mapping each city to the quarter from which merges supersede the mixed partition.
_REVISED_SINCE_KEY = "revised_since"


class HistoryTable(Table):
    """An SCD Type 2 table in which every file is sorted by `key`."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path, [PART, CITY])
        self._key = key

    def read(self) -> DataFrame:
        return self._with_parts().drop(PART, CITY)

    def unsettled(self, cities: Set[str], quarter: str) -> DataFrame:
        """Return the versions for `cities` that were not closed before `quarter`.

        Files that contain no such versions are pruned.
        """
        partition_col = col(PART)
        revised_since = self.progress().get(_REVISED_SINCE_KEY, {})
        partition_filter = col(CITY).isin(cities) & (
            (partition_col == OPEN) | (partition_col >= quarter)
        )
        if not all(
            city in revised_since and revised_since[city] <= quarter for city in cities
        ):
            partition_filter |= partition_col == MIXED
        versions_df = self._with_parts().where(partition_filter).drop(PART, CITY)
        return versions_df.where(col("city").isin(cities) & not_closed_before(quarter))

    def revise(
        self, cities: Set[str], quarter: str, versions_df: DataFrame, progress: Mapping
    ) -> None:
        """Atomically replace the versions returned by `unsettled` with `versions_df`."""
        stale_partitions = [
            (closed_in, city)
            for closed_in, city in self.partitions()
            if city in cities
            and closed_in != MIXED
            and (closed_in == OPEN or closed_in >= quarter)
        ]
        revised_since = self.progress().get(_REVISED_SINCE_KEY, {})
        revised_since |= {
            city: min(revised_since.get(city, quarter), quarter) for city in cities
        }
        updated_progress = {**progress, _REVISED_SINCE_KEY: revised_since}
        self.replace_partitions(
            self._in_parts(versions_df),
            stale_partitions,
            progress=updated_progress,
            arranged=True,
        )

    def replace(
        self, df: DataFrame, *, progress: Mapping | None = None, arranged: bool = False
    ) -> None:
        mixed_df = self._sorted(
            df.withColumns(dict.fromkeys(self.partition_by, lit(MIXED)))
        )
        super().replace(
            mixed_df,
            progress={**(progress or {}), _REVISED_SINCE_KEY: {}},
            arranged=True,
        )

    def append(
        self, df: DataFrame, *, progress: Mapping | None = None, arranged: bool = False
    ) -> None:
        super().append(self._in_parts(df), progress=progress, arranged=True)

    def _with_parts(self) -> DataFrame:
        marker = self._marker()
        df = self._scan(marker)
        revised_since = marker.progress.get(_REVISED_SINCE_KEY, {})
        for quarter in sorted(set(revised_since.values())):
            cities = [
                city
                for city, since_quarter in revised_since.items()
                if since_quarter == quarter
            ]
            is_superseded = (
                (col(PART) == MIXED)
                & col("city").isin(cities)
                & not_closed_before(quarter)
            )
            df = df.where(~holds(is_superseded))
        return df

    def _in_parts(self, versions_df: DataFrame) -> DataFrame:
        partitioned_df = versions_df.withColumns(
            {PART: coalesce(END_QUARTER_COLUMN, lit(OPEN)), CITY: col("city")}
        )
        return self._sorted(self.arrange(partitioned_df))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return sort_for_write(df, self.partition_by, *self._key)
