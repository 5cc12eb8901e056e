"""The raw table: every stored tick, with its load metadata."""

import datetime as dt
from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp, element_at, lit, split

from tickflow import schemas
from tickflow.functions.utc import utc_date
from tickflow.sources import partitioned
from tickflow.sources.loads import LoadTable, CommitConflictError
from tickflow.sources.tables import read_table, stream_table

_APPEND_RETRIES = 4


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole raw table: a load table, a date/symbol-partitioned table or plain Parquet."""
    table = LoadTable(spark, path)
    if table.segments():
        return table.read(schemas.RAW)
    if partitioned.is_partitioned_table(table.folder):
        # Empty symbols are written to the null partition. Raw symbols are never null, so restore "".
        return partitioned.lookup_ticks(spark, path).fillna("", "symbol")
    return read_table(spark, path, schemas.RAW)


def stream_raw(spark: SparkSession, path: str) -> DataFrame:
    """Stream complete loads from the raw table in order. The table may still be empty."""
    table = LoadTable(spark, path)
    if partitioned.is_streaming_table(table.folder):
        return partitioned.follow(spark, path).fillna("", "symbol")
    if table.segments() or not (table.folder.is_file() or table.folder.names("[^_.]*")):
        return table.follow(schemas.RAW)
    return stream_table(spark, path, schemas.RAW)


class DateIndex:
    """Index of the UTC dates in each raw segment. Segments are immutable, so dates are cached."""

    def __init__(self, table: LoadTable):
        self._table = table
        self._dates: dict[str, set[dt.date]] = {}

    def ticks_around(self, dates: Collection[dt.date]) -> DataFrame:
        """Read all ticks from active segments containing any of `dates`, skipping the others."""
        active = self._table.live()
        if unindexed := [
            segment for segment in active if segment.name not in self._dates
        ]:
            path_parts = split("_metadata.file_path", "/")
            by_segment = self._table.read_segments(unindexed, schemas.TICK).groupBy(
                element_at(path_parts, -2)
            )
            self._dates |= dict(
                by_segment.agg(collect_set(utc_date("timestamp"))).collect()
            )
        self._dates = {
            segment.name: set(self._dates.get(segment.name, ())) for segment in active
        }
        matching = [
            segment
            for segment in active
            if self._dates[segment.name].intersection(dates)
        ]
        return self._table.read_segments(matching, schemas.TICK)


def add_load_metadata(ticks_df: DataFrame, load_id: Column) -> DataFrame:
    """Convert ticks to raw rows by adding the UTC date, load ID and load timestamp."""
    metadata_columns = {
        "date": utc_date("timestamp"),
        "batch_id": load_id.cast("long"),
        "loaded_at": current_timestamp(),
    }
    extra_columns = [name for name in ticks_df.columns if name not in schemas.RAW.names]
    return ticks_df.withColumns(metadata_columns).select(
        *schemas.RAW.names, *extra_columns
    )


def _require_load_table_layout(table: LoadTable) -> None:
    """Reject a path with data in another layout, which a first load would hide from `read_raw`."""
    folder = table.folder
    if (
        folder.is_file()
        or partitioned.is_partitioned_table(folder)
        or folder.names("{*.parquet,*=*}")
    ):
        raise FileExistsError(
            f"{folder.path} holds ticks in another layout, which takes no loads"
        )


def append_ticks(
    table: LoadTable,
    ticks_df: DataFrame,
    tag: str | None = None,
    keep_empty: bool = False,
) -> int:
    """Append ticks as the next load and return the row count.

    If a concurrent job commits that load ID first, the write is retried with the next ID. Once
    retries are exhausted, this raises CommitConflictError and nothing is appended. Plain Parquet
    and date-partitioned tables are rejected; convert them to a load table with `import_raw`.
    """

    def try_append() -> int:
        load_id = table.next_load()
        if load_id == 0:
            _require_load_table_layout(table)
        raw_df = add_load_metadata(ticks_df, lit(load_id))
        commit_empty = keep_empty or load_id == 0
        return table.append(
            raw_df, load=load_id, tag=tag, evolve=True, keep_empty=commit_empty
        )

    for _ in range(_APPEND_RETRIES):
        with suppress(CommitConflictError):
            return try_append()
    return try_append()


def import_rows(raw_df: DataFrame, table_path: str) -> LoadTable:
    """Create a load table, which supports appends and compaction, from raw rows.

    Rows keep their load IDs, and later loads continue from the highest one.
    """
    table = LoadTable(raw_df.sparkSession, table_path)
    table.append(raw_df, load=max(0, raw_df.agg(F.max("batch_id")).first()[0] or 0))
    return table


def import_raw(spark: SparkSession, source_path: str, table_path: str) -> LoadTable:
    """Import an entire raw table into a load table; see `import_rows`."""
    return import_rows(read_raw(spark, source_path), table_path)
