"""Versioning and corrections for a date-partitioned raw table written by a stream.

Each non-empty micro-batch and each correction creates a version. A row is valid from the load or
correction that inserted it until the correction that retracted it. Any version is therefore a
filter over data that is already stored, and later commits cannot change it.
"""

from datetime import UTC, datetime, timedelta
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_millis

from tickflow import schemas
from tickflow.sources import partitioned, streamed
from tickflow.sources.editions import Editions
from tickflow.sources.folders import Folder
from tickflow.sources.loads import CommitConflictError
from tickflow.sources.raw import add_load_metadata
from tickflow.sources.streamed import CORRECTIONS, INSERT, RETRACT, StreamPosition
from tickflow.sources.tables import create_small_dataframe, write_counted
from tickflow.sources.versions import HISTORY_SCHEMA, RawVersions, VersionNotFoundError

# Lookback intervals to search for the latest load before falling back to a full scan.
_LOOKBACK_INTERVALS = (timedelta(minutes=5), timedelta(hours=2), timedelta(days=5))


class Commit(NamedTuple):
    """A table version, covering everything through `last_load` and `last_correction`."""

    last_load: int
    last_correction: int
    operation: str
    committed_at: datetime


class StreamedVersions:
    """A point-in-time view of the streaming table at `path`, with the `RawVersions` interface.

    `mark` and `changes_since` open only recent files. Resolving version numbers scans all load IDs
    and collects one row per micro-batch to the driver. A load's time is its micro-batch start time.
    """

    is_filed_by_date = True

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        # List corrections first, so that no correction is visible without the loads preceding it.
        self._corrections = streamed.list_corrections(spark, self.path)
        self.position = self._newest_load()

    def _newest_load(self) -> StreamPosition:
        """Find the position of the latest load, scanning recent files first.

        Loads are written sequentially, so if any files are recent, the latest load's files are.
        """
        max_position = F.max(struct("batch_id", "written_at"))
        now = datetime.now(UTC)
        for since in (
            *(
                int((now - lookback).timestamp() * 1000)
                for lookback in _LOOKBACK_INTERVALS
            ),
            0,
        ):
            rows = partitioned.read_streamed_raw(self._folder, since).dropna(
                subset="batch_id"
            )
            if latest := rows.agg(max_position).first()[0]:
                return StreamPosition(*latest)
        return StreamPosition()

    def _loads(self, after: int, through: int, since: int = 0) -> DataFrame:
        rows = partitioned.read_streamed_raw(self._folder, since).select(
            *schemas.RAW.names
        )
        return rows.filter((col("batch_id") > after) & (col("batch_id") <= through))

    def _state(self, last_load: int, last_correction: int) -> DataFrame:
        rows = self._loads(0, last_load)
        rows = streamed.corrected(rows, self.path, self._corrections, last_correction)
        return rows.fillna("", "symbol")

    @cached_property
    def _commits(self) -> list[Commit]:
        loads = (
            self._loads(0, self.position.load).select("batch_id").distinct().collect()
        )
        events = [
            Commit(n, -1, "append", datetime.fromtimestamp(n / 1000, UTC))
            for (n,) in loads
        ]
        for snapshot, change, after_load, _ in self._corrections:
            operation = "append" if change == INSERT else change
            events.append(
                Commit(after_load, snapshot.number, operation, snapshot.published_at)
            )
        commits, last_correction = [], -1
        for event in sorted(events):
            last_correction = max(last_correction, event.last_correction)
            operation = event.operation if commits else "write"
            commits.append(
                event._replace(last_correction=last_correction, operation=operation)
            )
        return commits

    @property
    def newest(self) -> int:
        """The latest version number, or -1 if there are no commits."""
        return len(self._commits) - 1

    def history(self) -> DataFrame:
        """Return the operation, commit time and latest load ID of each version."""
        records = (
            (v, c.operation, c.committed_at, c.last_load)
            for v, c in enumerate(self._commits)
        )
        return create_small_dataframe(self.spark, records, HISTORY_SCHEMA)

    def _held(self, version: int | None) -> int:
        version = self.newest if version is None else version
        if not 0 <= version <= self.newest:
            raise VersionNotFoundError(f"{self.path} has no version {version}")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        if version is None:
            return self._state(self.position.load, self.last_correction)
        commit = self._commits[self._held(version)]
        return self._state(commit.last_load, commit.last_correction)

    def version_at(self, as_of: datetime) -> int:
        """Return the version that was current at `as_of`."""
        if versions := [
            v for v, commit in enumerate(self._commits) if commit.committed_at <= as_of
        ]:
            return versions[-1]
        raise VersionNotFoundError(f"{self.path} had no version at {as_of}")

    def after_load(self, load_id: int | None) -> DataFrame:
        """Read the table as of the last load at or before `load_id`, ignoring later corrections."""
        last_load = max(
            (c.last_load for c in self._commits if c.last_load <= (load_id or 0)),
            default=0,
        )
        return self._state(
            last_load, sum(c.after_load < last_load for c in self._corrections) - 1
        )

    @property
    def last_correction(self) -> int:
        """The offset to pass to `corrected_after` to get subsequent corrections."""
        return len(self._corrections) - 1

    def correction_rows(self) -> DataFrame:
        """Return all backfilled and retracted rows, with `change` and `correction` columns."""
        if self._corrections:
            return streamed.correction_rows(
                self.spark, self.path, self._corrections[-1]
            )
        return create_small_dataframe(
            self.spark, [], f"{schemas.RAW.toDDL()}, change string, correction int"
        )

    def corrected_after(self, last_correction: int) -> DataFrame | None:
        """Return the rows inserted or retracted by later corrections, or None if there are none."""
        if last_correction >= self.last_correction:
            return None
        new_corrections = self.correction_rows().filter(
            col("correction") > last_correction
        )
        return new_corrections.select(*schemas.RAW.names)

    def changes(
        self, after: int | None = None, through: int | None = None
    ) -> DataFrame:
        """Return the change feed for versions (`after`, `through`], with `version` and `change`."""
        after, through = -1 if after is None else self._held(after), self._held(through)
        if after > through:
            raise ValueError(f"version {through} comes before version {after}")
        version_by_load, version_by_correction = {}, {}
        for version, commit in enumerate(self._commits):
            version_by_load.setdefault(commit.last_load, version)
            version_by_correction.setdefault(commit.last_correction, version)

        def join_versions(
            rows: DataFrame, join_key: str, versions: dict[int, int]
        ) -> DataFrame:
            in_range = (pair for pair in versions.items() if after < pair[1] <= through)
            joined = rows.join(
                create_small_dataframe(
                    self.spark, in_range, f"{join_key} long, version int"
                ),
                join_key,
            )
            return joined.select("version", "change", *schemas.RAW.names).fillna(
                "", "symbol"
            )

        after_load = self._commits[after].last_load if after >= 0 else 0
        appended = self._loads(after_load, self._commits[through].last_load)
        inserted = join_versions(
            appended.withColumn("change", lit(INSERT)), "batch_id", version_by_load
        )
        return inserted.union(
            join_versions(self.correction_rows(), "correction", version_by_correction)
        )

    def _mark(self, position: StreamPosition, correction_count: int) -> str:
        folders = [
            correction.edition.folder
            for correction in self._corrections[:correction_count]
        ]
        digest = sha256(f"{self._folder.qualified()} {folders}".encode()).hexdigest()
        return f"{position.load}-{position.written_at}-{correction_count}-{digest[:16]}"

    def mark(self) -> str:
        """Return a token that identifies the current version and is unique to this table."""
        return self._mark(self.position, len(self._corrections))

    def is_at(self, version_token: str | None) -> bool:
        """Return whether `version_token` identifies the latest version."""
        return version_token == self.mark()

    def changes_since(self, version_token: str | None) -> DataFrame | None:
        """Return the rows inserted or retracted since `version_token`.

        Returns None if the token does not belong to this table.
        """
        *fields, _ = (version_token or "").split("-")
        if len(fields) != 3:
            return None
        load_id, written_at, correction_count = map(int, fields)
        token_position = StreamPosition(load_id, written_at)
        if self._mark(token_position, correction_count) != version_token:
            return None
        if (
            load_id
            and self._loads(
                load_id - 1, load_id, token_position.earliest_file
            ).isEmpty()
        ):
            return None
        appended = self._loads(
            load_id, self.position.load, token_position.earliest_file
        ).fillna("", "symbol")
        corrected = self.corrected_after(correction_count - 1)
        return appended if corrected is None else appended.union(corrected)

    def insert(self, ticks: DataFrame, now: datetime | None = None) -> int:
        """Insert ticks in a single commit and return the row count.

        The ticks reuse the latest load ID. A new ID could be higher than that of an in-flight
        micro-batch, which incremental jobs that track load times would then skip.
        """
        load_id = lit(self.position.load)
        rows = add_load_metadata(ticks, load_id).withColumn(
            "loaded_at", timestamp_millis(load_id)
        )
        return self._correct(INSERT, rows, now)

    def retract(
        self, to_retract: DataFrame, keys: list[str], now: datetime | None = None
    ) -> int:
        """Retract the rows matching `to_retract`, which must be unique on `keys`; return the count."""
        return self._correct(RETRACT, self.read().join(to_retract, keys), now)

    def _correct(self, change: str, rows: DataFrame, now: datetime | None) -> int:
        """Publish a snapshot of the existing corrections plus `rows`, unless `rows` is empty.

        Raises `CommitConflictError` if another job has corrected the table concurrently.
        """
        store = Editions(self.spark, f"{self.path}/{CORRECTIONS}")
        existing = self._corrections
        change_columns = {"change": lit(change), "correction": lit(len(existing))}
        all_corrections = self.correction_rows().unionByName(
            rows.withColumns(change_columns), True
        )
        staging = store.draft()
        try:
            total_count = write_counted(all_corrections.hint("rebalance"), staging.path)
            if added_count := total_count - (existing[-1].rows if existing else 0):
                after_load = self._newest_load().load
                if len(store.published()) != len(existing):
                    raise CommitConflictError(f"another job has corrected {self.path}")
                store.publish(staging, f"{change}-{after_load}-{total_count}", now)
        finally:
            if all(snapshot.folder != staging.name for snapshot in store.published()):
                staging.remove()
        return added_count


Versions = RawVersions | StreamedVersions
RawSource = str | Versions


def resolve_raw_versions(spark: SparkSession, raw: RawSource) -> Versions:
    """Open the current versioned view of a batch or streaming raw table, or return a given view."""
    if isinstance(raw, Versions):
        return raw
    is_streaming = partitioned.is_streaming_table(Folder(spark, raw))
    return (StreamedVersions if is_streaming else RawVersions)(spark, raw)
