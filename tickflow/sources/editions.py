"""Tables that are replaced whole, without a moment at which they are missing or half-written.

    vwap/
        edition-<id>/       the rows of one rebuild
        _published/7.<time>.<source>.edition-<id>
        _served/<name>      a table in Spark's catalog that follows the editions

A rebuild writes to a fresh folder and then publishes it by making one empty file. Readers take the
edition with the highest number, so a draft that was never published is never seen. Nothing is
renamed or changed, which makes this safe on object storage too. Until it expires, a replaced
edition can still be read, and can be published again to undo a rebuild.
"""

import re
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tickflow.sources.folders import RETENTION, Folder, StagingFolder

_PUBLISHED, _SERVED = "_published", "_served"
_ENTRY_PATTERN = re.compile(rf"edition-[0-9a-f]+|{_PUBLISHED}|{_SERVED}")
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}")


class SnapshotNotFoundError(LookupError):
    """The requested snapshot does not exist or has expired."""


class Snapshot(NamedTuple):
    number: int
    published_at: datetime
    # Identifies the input the snapshot was built from; empty if unknown.
    source: str
    folder: str


class Editions:
    """Manages the snapshots of the table at a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def published(self) -> list[Snapshot]:
        """List every snapshot ever published, oldest first."""
        markers = (
            name.split(".") for name in self.folder.names(f"{_PUBLISHED}/[0-9]*")
        )
        return sorted(
            Snapshot(
                int(version),
                datetime.fromtimestamp(int(epoch_seconds), UTC),
                source,
                folder,
            )
            for version, epoch_seconds, source, folder in markers
        )

    def current(self) -> Snapshot | None:
        return max(self.published(), default=None)

    def current_at(self, as_of: datetime) -> Snapshot:
        """Return the snapshot that was current at `as_of`, with one-second precision."""
        snapshot = max(
            (s for s in self.published() if s.published_at <= as_of), default=None
        )
        if snapshot is None or not self.folder.names(snapshot.folder):
            raise SnapshotNotFoundError(
                f"{self.folder.path} holds no edition of {as_of}"
            )
        return snapshot

    def source(self) -> str | None:
        """Return the source the current snapshot was built from."""
        return (snapshot := self.current()) and snapshot.source

    def folders_by_source(self) -> dict[str, str]:
        """Map known sources to stored snapshot directories, oldest first, unless rolled back."""
        sources: dict[str, list[str]] = {}
        for snapshot in self.published():
            while (
                snapshot.folder in sources
                and next(reversed(sources)) != snapshot.folder
            ):
                sources.popitem()
            sources.setdefault(snapshot.folder, []).append(snapshot.source)
        existing_folders = set(self.folder.names())
        available = (folder for folder in sources if folder in existing_folders)
        return {
            source: folder
            for folder in available
            for source in sources[folder]
            if source
        }

    def require_nothing_else(self) -> None:
        if self.folder.is_file() or not all(
            map(_ENTRY_PATTERN.fullmatch, self.folder.names())
        ):
            raise FileExistsError(
                f"{self.folder.path} holds something other than editions"
            )

    def draft(self) -> StagingFolder:
        """Return a staging directory for the next snapshot, not yet visible to readers."""
        self.require_nothing_else()
        return StagingFolder(self.spark, self.folder.path, "edition")

    def publish(
        self, staging: StagingFolder, source: str | None, now: datetime | None = None
    ) -> None:
        """Publish a fully written snapshot as current and update its registered catalog tables."""
        staging.sign()
        self._make_current(staging.name, source, now)

    def confirm(self, source: str, now: datetime | None = None) -> None:
        """Record that a newer `source` produces the same rows as the current snapshot."""
        self._make_current(self.current().folder, source, now)

    def restore(
        self,
        version: int,
        retention: timedelta = RETENTION,
        now: datetime | None = None,
    ) -> None:
        """Republish an earlier snapshot as the next version without copying data.

        The snapshot keeps its source, so restatement resumes from there. A snapshot past its
        `retention` is rejected even if it still exists, because a cleanup may be deleting it.
        """
        snapshot = max(
            (s for s in self.published() if s.number == version), default=None
        )
        if snapshot is None or not self.folder.names(snapshot.folder):
            raise SnapshotNotFoundError(
                f"{self.folder.path} holds no edition {version}"
            )
        if f"{self.folder.path}/{snapshot.folder}" in self.expired(retention, now):
            raise SnapshotNotFoundError(
                f"edition {version} of {self.folder.path} has expired"
            )
        self._make_current(snapshot.folder, snapshot.source, now)

    def _make_current(
        self, folder: str, source: str | None, now: datetime | None
    ) -> None:
        current = self.current()
        epoch_seconds = int((now or datetime.now(UTC)).timestamp())
        version = current.number + 1 if current else 0
        self.folder.mark(
            f"{_PUBLISHED}/{version}.{epoch_seconds}.{source or ''}.{folder}"
        )
        for table_name in self.folder.names(f"{_SERVED}/[^.]*"):
            self._switch(table_name)

    def serve_as(self, table_name: str) -> None:
        """Register a Spark catalog table that is repointed to each newly published snapshot."""
        if not self.current():
            raise FileNotFoundError(f"{self.folder.path} has no edition yet")
        self._switch(table_name)
        self.folder.mark(f"{_SERVED}/{table_name}")

    def _switch(self, table_name: str) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(table_name):
            raise ValueError(f"not a plain table name: {table_name!r}")
        root = self.folder.qualified()
        location = f"{root}/{self.current().folder}"
        if not self.spark.catalog.tableExists(table_name):
            self.spark.catalog.createTable(table_name, location, "parquet")
            return
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}")
        paths = [
            row.data_type
            for row in details.filter(col("col_name") == "Location").collect()
        ]
        if not any(
            unquote(path).startswith(unquote(f"{root}/edition-")) for path in paths
        ):
            raise FileExistsError(
                f"the catalog's {table_name} is another table than {root}"
            )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{escaped_location}'")

    def expired(
        self, retention: timedelta = RETENTION, now: datetime | None = None
    ) -> list[str]:
        """List the paths of stored snapshots last superseded more than `retention` ago."""
        cutoff = (now or datetime.now(UTC)) - retention
        existing_folders = self.folder.names()
        successors = {
            old.folder: new for old, new in pairwise([*self.published(), None])
        }
        return [
            f"{self.folder.path}/{folder}"
            for folder, successor in successors.items()
            if successor
            and successor.published_at < cutoff
            and folder in existing_folders
        ]

    def remove_expired(
        self, retention: timedelta = RETENTION, now: datetime | None = None
    ) -> list[str]:
        """Delete the `expired` snapshots written by this process and return their paths."""
        names = (path.rpartition("/")[2] for path in self.expired(retention, now))
        owned_folders = list(
            filter(
                None,
                (StagingFolder.signed(self.spark, self.folder.path, n) for n in names),
            )
        )
        for folder in owned_folders:
            folder.remove()
        return [folder.path for folder in owned_folders]
