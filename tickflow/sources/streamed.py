"""Read a table written by Spark's file sink, including its compacted files and corrections.

    by_day/
        date=.../symbol=.../    files written by the stream, listed in `_spark_metadata`
        _compacted/             the same rows in fewer files, written by a second stream
        _compaction/            the compaction stream's checkpoint and progress markers
        _corrections/           backfilled and retracted ticks, stored as snapshots

Only the owning stream may modify a sink's files. Compaction therefore writes a copy that readers
prefer, and corrections are applied on read with a union and an anti join. No files are renamed or
rewritten, and ingestion never pauses. Times are in milliseconds, from the storage system's clock.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, nullif, unix_millis
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.plans.lookups import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from tickflow.sources.editions import Snapshot, Editions
from tickflow.sources.folders import Folder

COMPACTED = "_compacted"
COMPACTION = "_compaction"
CORRECTIONS = "_corrections"
INSERT, RETRACT = "insert", "retract"
# Maximum tolerated clock skew between storage servers.
CLOCK_SLACK = 60_000
_ROW_KEY = ("symbol", "timestamp", "batch_id")


class StreamPosition(NamedTuple):
    """A load ID and the time that load's last file was written."""

    load: int = 0
    written_at: int = 0

    @property
    def earliest_file(self) -> int:
        """Lower bound on the modification time of files from later loads."""
        return self.written_at - CLOCK_SLACK


class Correction(NamedTuple):
    """A corrections snapshot with its latest change type, preceding load ID and total row count."""

    edition: Snapshot
    change: str
    after_load: int
    rows: int


def file_modification_time() -> Column:
    """Return the modification time of a row's file. Filtering on it prunes files before the scan."""
    return unix_millis("_metadata.file_modification_time")


def get_compaction_position(table: Folder) -> StreamPosition:
    markers = (name.split("-") for name in table.names(f"{COMPACTION}/through/[0-9]*"))
    return max(
        (StreamPosition(*map(int, marker)) for marker in markers),
        default=StreamPosition(),
    )


def mark_compacted(table: Folder, position: StreamPosition) -> None:
    table.mark(f"{COMPACTION}/through/{position.load}-{position.written_at}")


def read_stored_rows(table: Folder, schema: StructType, since: int = 0) -> DataFrame:
    """Read the rows written at or after `since`, adding `written_at` and source `file` columns."""

    def read_files(
        path: str, file_schema: StructType, min_mtime: int, written_at: Column
    ) -> DataFrame:
        rows = (
            table.spark.read.schema(file_schema)
            .parquet(path)
            .filter(file_modification_time() >= min_mtime)
        )
        return rows.withColumns(
            {"written_at": written_at, "file": col("_metadata.file_path")}
        )

    position = get_compaction_position(table)
    sink_rows = read_files(
        table.path, schema, max(since, position.earliest_file), file_modification_time()
    )
    if not position.load:
        return sink_rows
    compacted_schema = StructType([*schema]).add("written_at", "long")
    load_id = col("batch_id")
    compacted = read_files(
        f"{table.path}/{COMPACTED}", compacted_schema, since, col("written_at")
    )
    # A running or interrupted compaction may also have written later loads, in full or in part.
    fully_compacted = compacted.filter(
        (load_id <= position.load) & (col("written_at") >= since)
    )
    return sink_rows.filter(load_id > position.load).unionByName(fully_compacted)


def list_corrections(spark: SparkSession, path: str) -> list[Correction]:
    """List the table's corrections, oldest first."""
    snapshots = Editions(spark, f"{path}/{CORRECTIONS}").published()
    parsed = ((snapshot, *snapshot.source.split("-")) for snapshot in snapshots)
    return [
        Correction(s, change, int(load_id), int(row_count))
        for s, change, load_id, row_count in parsed
    ]


def correction_rows(spark: SparkSession, path: str, newest: Correction) -> DataFrame:
    """Read the raw rows of all corrections, with their `change` type and `correction` number."""
    return spark.read.parquet(f"{path}/{CORRECTIONS}/{newest.edition.folder}")


def corrected(
    rows: DataFrame,
    path: str,
    corrections: list[Correction],
    through: int | None = None,
) -> DataFrame:
    """Apply `corrections` to the stream's raw `rows`, up to correction number `through` if given.

    A retraction only removes rows that existed when it ran, not identical rows added later.
    """
    through = len(corrections) - 1 if through is None else through
    if through < 0:
        return rows
    spark = rows.sparkSession
    latest = corrections[-1]
    correction_number = col("correction")
    changes = correction_rows(spark, path, latest).filter(correction_number <= through)
    # Match the sink's rows, where an empty symbol is read back as null.
    changes = changes.withColumn("symbol", nullif("symbol", lit("")))
    inserted = changes.filter(col("change") == INSERT).select(
        *schemas.RAW.names, correction_number
    )
    retracted = changes.filter(col("change") == RETRACT).select(
        *(col(name).alias(f"gone_{name}") for name in (*_ROW_KEY, "correction"))
    )
    size_bytes = Folder(spark, path).size(f"{CORRECTIONS}/{latest.edition.folder}")
    can_broadcast = (
        latest.rows <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES
    )
    key_conditions = [col(name).eqNullSafe(col(f"gone_{name}")) for name in _ROW_KEY]
    join_conditions = [*key_conditions, correction_number < col("gone_correction")]
    all_rows = rows.withColumn("correction", lit(-1)).unionByName(inserted)
    remaining = all_rows.join(
        broadcast(retracted) if can_broadcast else retracted,
        join_conditions,
        "left_anti",
    )
    return remaining.drop("correction")
