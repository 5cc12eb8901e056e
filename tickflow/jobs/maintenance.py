"""Daily compaction and retention for tables that accumulate small files from streaming writes."""

import logging
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    isnull,
    lit,
    unix_date,
    when,
)

from tickflow import schemas
from tickflow.functions.utc import utc_date
from tickflow.sources.editions import Editions
from tickflow.sources.folders import RETENTION, Folder
from tickflow.sources.loads import LoadTable, CommitConflictError, Segment
from tickflow.sources.partitioned import is_streaming_table
from tickflow.sources.streamed import CORRECTIONS
from tickflow.sources.streamed_versions import StreamedVersions
from tickflow.sources.tables import create_small_dataframe
from tickflow.streaming.compaction import compact_streaming_table, count_rows_and_files

log = logging.getLogger(__name__)

# Start time of the daily run, as an offset from midnight UTC.
COMPACTION_TIME = timedelta(hours=6)
_EPOCH_ORDINAL = datetime(1970, 1, 1).toordinal()
_REPORT_SCHEMA = (
    "table_name string, rows_before long, rows_after long, files_before long, files_after long,"
    " removed_folders array<string>, expired_folders array<string>"
)


def _count_rows_and_files(
    table: LoadTable, segments: Iterable[Segment]
) -> tuple[int, int]:
    """Count rows and files in `segments`. No columns are read, so a placeholder schema suffices."""
    if not (segments := list(segments)):
        return 0, 0
    df = table.read_segments(segments, "none int")
    return df.count(), len(df.inputFiles())


def _compact_streamed_table(
    table: Folder, retention: timedelta, now: datetime | None
) -> tuple | None:
    """Compact a file sink's ticks and return its report row, or None if it has no ticks."""
    if not (last_load := StreamedVersions(table.spark, table.path).position.load):
        return None
    rows_before, files_before = counts_before = count_rows_and_files(table, last_load)
    was_compacted = compact_streaming_table(table.spark, table.path)
    rows_after, files_after = (
        count_rows_and_files(table, last_load) if was_compacted else counts_before
    )
    log.info("%s: %d files became %d", table.path, files_before, files_after)
    snapshots = Editions(table.spark, f"{table.path}/{CORRECTIONS}")
    retention_results = snapshots.remove_expired(retention, now), snapshots.expired(
        retention, now
    )
    return rows_before, rows_after, files_before, files_after, *retention_results


def compact_tables(
    spark: SparkSession,
    tables: Mapping[str, LoadTable | str],
    retention: timedelta = RETENTION,
    now: datetime | None = None,
    always: bool = False,
) -> DataFrame:
    """Compact each named table and report its row and live file counts before and after.

    Replaced folders are retained for active readers. Once they were replaced more than `retention`
    ago, those written by any job in this process are removed. Those from other runs are only listed
    in `expired_folders`, for storage-level cleanup: this library never deletes data from an earlier
    run. A file sink's own files never expire, because its metadata log still references them. Plain
    Parquet tables are skipped.
    """
    report_rows = []
    for name, table_or_path in tables.items():
        table = (
            table_or_path
            if isinstance(table_or_path, LoadTable)
            else LoadTable(spark, table_or_path)
        )
        if is_streaming_table(table.folder) and (
            stats := _compact_streamed_table(table.folder, retention, now)
        ):
            report_rows.append((name, *stats))
            continue
        if not (before := set(table.live())):
            log.info("%s has no loads to compact", name)
            continue
        table.compact(now, always)
        after = set(table.live())
        (rows, files), (old_rows, old_files), (new_rows, new_files) = (
            _count_rows_and_files(table, segments)
            for segments in (before & after, before - after, after - before)
        )
        removed = table.remove_expired(retention, now)
        expired = table.expired(retention, now)
        log.info(
            "%s: %d files became %d; %d expired folders were removed and %d are left",
            *(name, old_files, new_files, len(removed), len(expired)),
        )
        counts = rows + old_rows, rows + new_rows, files + old_files, files + new_files
        report_rows.append((name, *counts, removed, expired))
    return create_small_dataframe(spark, report_rows, _REPORT_SCHEMA)


def expire_editions(
    spark: SparkSession,
    paths: Iterable[str],
    retention: timedelta = RETENTION,
    now: datetime | None = None,
) -> list[str]:
    """Remove this run's expired snapshots of rebuilt tables, and return those from other runs."""
    remaining_expired = []
    for snapshots in (Editions(spark, path) for path in paths):
        for path in snapshots.remove_expired(retention, now):
            log.info("removed %s", path)
        remaining_expired += snapshots.expired(retention, now)
    if remaining_expired:
        log.info("%d expired editions of earlier runs are left", len(remaining_expired))
    return remaining_expired


def compact_when_due(table: LoadTable, min_loads: int) -> None:
    """Compact and remove expired folders once at least `min_loads` loads are pending.

    Intended for jobs that append continuously. If the commit conflicts with a concurrent correction
    to the same loads, the next call retries.
    """
    if len(table.pending()) >= min_loads:
        with suppress(CommitConflictError):
            table.compact(always=True)
        table.remove_expired()


def replay_maintenance(
    raw: DataFrame, table: LoadTable, now: datetime, retention: timedelta = RETENTION
) -> None:
    """Populate a new table as if daily maintenance had run up to `now`.

    Each UTC date of `loaded_at` becomes one load, numbered by the date's ordinal and compacted by
    the 06:00 run the next morning. Retention is applied last. The source is read once regardless of
    the number of dates: all loads are written together, followed by all compacted folders.
    """
    if table.segments():
        raise FileExistsError(f"{table.folder.path} already holds loads")
    load_id = unix_date(utc_date("loaded_at")) + _EPOCH_ORDINAL
    raw_with_load = raw.withColumn("load", load_id)
    last_due_day = (now.astimezone(UTC) - COMPACTION_TIME).toordinal() - 1
    originals_dir = table.staging()
    compacted_dir = table.staging()
    try:
        raw_with_load.write.partitionBy("load").parquet(originals_dir.path)
        reader = raw.sparkSession.read.schema(raw_with_load.schema).option(
            "basePath", originals_dir.path
        )
        if partition_names := originals_dir.names("load=*"):
            due_loads = reader.parquet(f"{originals_dir.path}/load=*").filter(
                col("load") <= last_due_day
            )
            due_loads.hint("rebalance", "load").write.partitionBy("load").parquet(
                compacted_dir.path
            )
        for day in sorted(int(name.partition("=")[2]) for name in partition_names):
            table.adopt(originals_dir.part(f"load={day}"), f"load-{day}")
            if day <= last_due_day:
                compacted_at = (
                    datetime.fromordinal(day + 1).replace(tzinfo=UTC) + COMPACTION_TIME
                )
                table.adopt(
                    compacted_dir.part(f"load={day}"),
                    f"merged-{day}-{day}",
                    compacted_at,
                )
    finally:
        originals_dir.remove()
        compacted_dir.remove()
    table.remove_expired(retention, now)


def retention_report(table: LoadTable) -> DataFrame:
    """Report original-file retention state and row counts by date for a `replay_maintenance` table."""
    load_date = utc_date("loaded_at").alias("load_date")
    originals = table.read_segments(
        [s for s in table.segments() if not s.merged], schemas.RAW
    )
    is_original = ~col("merged")
    state = when(col("live"), "live").when(isnull("removed_at"), "retained")
    retention_states = (
        table.history()
        .withColumn("days", (col("first_load") - _EPOCH_ORDINAL).cast("int"))
        .groupBy(date_from_unix_date("days").alias("load_date"))
        .agg(
            F.max(when(~is_original, col("written_at"))).alias("replaced_at"),
            F.max(when(is_original, state.otherwise("removed"))).alias("state"),
        )
    )
    row_stats = (
        originals.select(load_date, "volume", lit(False).alias("live"))
        .union(table.read(schemas.RAW).select(load_date, "volume", lit(True)))
        .groupBy("load_date")
        .agg(
            count_if(~col("live")).alias("original_rows"),
            count_if("live").alias("live_rows"),
            F.sum(when(col("live"), col("volume"))).alias("total_volume"),
        )
    )
    return retention_states.join(row_stats, "load_date")
