"""Keyed tables with merge-on-read upserts.

An upsert appends the new rows for the affected keys as a load, and readers resolve each key to the
latest load that contains it. Upserts are therefore atomic, and their cost scales with the change.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickflow.plans.lookups import join_null_safe, lookup_table
from tickflow.sources.loads import LoadTable, Segment

VERSION_COLUMN = "version"
# Above this many active loads, an upsert compacts them into one to keep reads cheap.
MAX_LIVE_LOADS = 32


class UpsertTable(LoadTable):
    """A table whose rows are replaced by key; a key may have multiple rows."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(
        self,
        rows: DataFrame,
        *,
        cleared: DataFrame | None = None,
        load: int | None = None,
        tag: str | None = None,
    ) -> int:
        """Replace all rows for the keys in `rows` or `cleared`; return the number of rows written.

        The `version` column records the load that wrote each row. Each key in `cleared` gets a
        tombstone with the negated load ID, which supersedes older rows and is hidden from readers.
        """
        load = self.next_load() if load is None else load
        versioned = rows.withColumn(VERSION_COLUMN, lit(load).cast("long"))
        if cleared is not None and self.segments():
            tombstones = cleared.select(
                *self.keys, lit(-load).cast("long").alias(VERSION_COLUMN)
            )
            versioned = versioned.unionByName(tombstones, allowMissingColumns=True)
        row_count = self.append(versioned, load=load, tag=tag)
        if len(self.live()) > MAX_LIVE_LOADS:
            self.compact()
            self.remove_expired()
        return row_count

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. Only keys are shuffled to find the latest versions."""
        return self._current(self.live(), schema)

    def _current(
        self, segments: list[Segment], schema: StructType | str | None = None
    ) -> DataFrame:
        rows = self.read_segments(segments, schema)
        if not segments or segments[0].first == segments[-1].last:
            return rows
        latest_versions = rows.groupBy(*self.keys).agg(
            F.max(F.abs(VERSION_COLUMN)).alias(VERSION_COLUMN)
        )
        latest_versions = lookup_table(latest_versions, "newest")
        return join_null_safe(
            rows, latest_versions, [*self.keys, VERSION_COLUMN], "left_semi"
        )

    def compact(self, now: datetime | None = None, always: bool = False) -> bool:
        """Rewrite the current rows into a single segment, dropping superseded rows."""
        active_segments = self.live()
        if len(active_segments) <= 1 and not (always and self.pending()):
            return False
        self.rewrite(
            active_segments, self._current(active_segments).hint("rebalance"), now
        )
        return True
