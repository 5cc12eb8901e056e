"""Keyed totals that are updated by appending and merged on read.

An update appends partial sums for the affected keys as a new load, and readers aggregate them.
Update cost is therefore independent of table size, and the upstream streaming query is stateless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tickflow.sources.loads import LoadTable

# Compact this many loads into one segment, including the preceding segment if it is still small.
LOADS_PER_FOLD = 32
SEALED_BYTES = 8 * 2**20


class TotalsTable(LoadTable):
    """A table with one row per key, whose other columns are combined by the `merge` aggregates."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], merge: list[Column]
    ):
        super().__init__(spark, path)
        self._keys, self._merge = keys, merge

    def _merged(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self._keys).agg(*self._merge)

    def add(self, partial_sums: DataFrame, tag: str | None = None) -> None:
        """Add partial sums to each key's totals, creating totals for new keys."""
        self.append(partial_sums, tag=tag)
        to_compact = self.pending()
        if len(to_compact) < LOADS_PER_FOLD:
            return
        older_segments = self.live()[: -len(to_compact)]
        if older_segments and self.folder.size(older_segments[-1].name) < SEALED_BYTES:
            to_compact.insert(0, older_segments[-1])
        compacted = self._merged(self.read_segments(to_compact)).sortWithinPartitions(
            *self._keys
        )
        self.rewrite(to_compact, compacted)
        self.remove_expired()

    def totals(self) -> DataFrame:
        """Return the current totals. Filters on the keys are pushed down to the file scan."""
        return self._merged(self.read())
