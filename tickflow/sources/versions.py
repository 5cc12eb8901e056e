"""Version history, time travel and change feed for the raw table.

Each commit creates a version, numbered from 0. A row is valid from the load in its `batch_id` until
it is retracted, if ever, and retracted rows are archived separately. A version can therefore be
reconstructed exactly even after its original files have expired.
"""

from datetime import datetime
from functools import cached_property, reduce
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    element_at,
    greatest,
    lit,
    split,
)

from tickflow import schemas
from tickflow.sources.folders import StagingFolder
from tickflow.sources.loads import LoadTable, Segment, get_active_segments
from tickflow.sources.raw import read_raw
from tickflow.sources.tables import create_small_dataframe

_RETRACTIONS_DIR = "_retractions"
HISTORY_SCHEMA = "version int, operation string, committed_at timestamp, last_load long"


class VersionNotFoundError(LookupError):
    """The requested table version is not available."""


class RawVersions:
    """A point-in-time view of the raw table at `path`. Later commits are not visible.

    A table stored as a `LoadTable` is versioned, while a plain table is read as is. For a
    date-partitioned table written by a stream, use `StreamedVersions`.
    """

    # Whether the table is partitioned by `date`, the UTC date of each row's timestamp.
    is_filed_by_date = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = LoadTable(spark, path)
        self.path = self._table.folder.path
        stored = self._table.segments()
        expired = set(self._table.given_up())
        self._stored = set(stored) - expired
        self._commits = sorted(
            expired.union(stored), key=lambda s: (s.moment, s.rank, s.name)
        )

    @cached_property
    def _unversioned(self) -> DataFrame:
        return read_raw(self.spark, self.path)

    @property
    def newest(self) -> int:
        """The latest version number, or -1 if there are no commits."""
        return len(self._commits) - 1

    def history(self) -> DataFrame:
        """Return the operation, commit time and latest load ID of each version."""

        def to_record(version: int, commit: Segment) -> tuple:
            rewrite_type = "retract" if commit.retracted else "compact"
            operation = (
                rewrite_type if commit.merged else "append" if version else "write"
            )
            return version, operation, self._table.written_at(commit), commit.moment[0]

        return create_small_dataframe(
            self.spark,
            (to_record(*pair) for pair in enumerate(self._commits)),
            HISTORY_SCHEMA,
        )

    def _held(self, version: int | None) -> int:
        version = self.newest if version is None else version
        if not 0 <= version <= self.newest:
            raise VersionNotFoundError(f"{self.path} has no version {version}")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        if version is None and not self._commits:
            return self._unversioned
        version = self._held(version)
        segments = get_active_segments(self._commits[: version + 1])
        if self._stored.issuperset(segments):
            return self._table.read_segments(segments, schemas.RAW)
        if self._was_replaced_after(version):
            raise VersionNotFoundError(f"version {version} of {self.path} has expired")
        not_yet_retracted = self.read().union(self.retracted(self.retractions(version)))
        return not_yet_retracted.filter(
            col("batch_id") <= self._commits[version].moment[0]
        )

    def _was_replaced_after(self, version: int) -> bool:
        """Return whether a commit after `version` overwrote the entire table."""
        commit_pairs = pairwise(self._commits[version:])
        return any(
            commit.merged and commit.last > previous.moment[0]
            for previous, commit in commit_pairs
        )

    def version_at(self, as_of: datetime) -> int:
        """Return the version that was current at `as_of`."""
        for version in range(self.newest, -1, -1):
            written_at = self._table.written_at(self._commits[version])
            if written_at and written_at <= as_of:
                return version
        raise VersionNotFoundError(f"{self.path} had no version at {as_of}")

    def after_load(self, load_id: int | None) -> DataFrame:
        """Read the table as of the last load at or before `load_id`, ignoring later retractions."""
        append_versions = [
            version
            for version, commit in enumerate(self._commits)
            if version == 0
            or (not commit.merged and load_id is not None and commit.last <= load_id)
        ]
        return self.read(max(append_versions, default=None))

    def retractions(self, after: int = -1) -> list[str]:
        """List the names of the retractions committed after a version, oldest first."""
        return [
            commit.retracted
            for commit in self._commits[after + 1 :]
            if commit.retracted
        ]

    def retracted(self, names: list[str], all_columns: bool = False) -> DataFrame:
        """Read the raw rows removed by the named retractions.

        Set `all_columns` to include the extra columns archived with them.
        """
        if not names:
            return create_small_dataframe(self.spark, [], schemas.RAW)
        paths = [f"{self.path}/{_RETRACTIONS_DIR}/{name}" for name in names]
        rows = self.spark.read.load(
            paths, "parquet", None if all_columns else schemas.RAW
        )
        return rows.drop("_folder")

    @property
    def last_correction(self) -> int:
        """The offset to pass to `corrected_after` to get subsequent retractions."""
        return self.newest

    def corrected_after(self, last_correction: int) -> DataFrame | None:
        """Return the rows removed by later retractions, or None if there are no such retractions."""
        names = self.retractions(last_correction)
        return self.retracted(names) if names else None

    def _loads(self, after: int, through: int) -> dict[Segment, int]:
        """Map each commit in (`after`, `through`] that appended rows to its version."""
        versions = range(after + 1, through + 1)
        return {
            self._commits[v]: v
            for v in versions
            if v == 0 or not self._commits[v].merged
        }

    def _load_of_row(self) -> Column:
        """Return each row's load ID. Rows in the initial write keep their original, lower `batch_id`."""
        return greatest("batch_id", lit(self._commits[0].last))

    def _appended(self, after: int, through: int) -> DataFrame:
        """Read the rows of `_loads` from their segments, or by `batch_id` if any have expired."""
        loads = list(self._loads(after, through))
        if self._stored.issuperset(loads):
            return self._table.read_segments(loads, schemas.RAW)
        rows = self.read().union(self.retracted(self.retractions(after)))
        rows = rows.filter(col("batch_id") <= loads[-1].last)
        return rows.filter(col("batch_id") >= loads[0].first) if after >= 0 else rows

    def changes(
        self, after: int | None = None, through: int | None = None
    ) -> DataFrame:
        """Return the change feed for versions (`after`, `through`], defaulting to the full history.

        Each row has a `version` and a `change` type, "insert" or "retract". A row inserted and then
        retracted within the range appears twice, and compactions produce no changes. The feed is
        derived from the commits, without diffing rows.
        """
        after, through = -1 if after is None else self._held(after), self._held(through)
        if after > through:
            raise ValueError(f"version {through} comes before version {after}")
        if self._was_replaced_after(max(after, 0)):
            raise VersionNotFoundError(f"{self.path} has been replaced whole since")
        load_versions = (
            (commit.last, version)
            for commit, version in self._loads(after, through).items()
        )
        version_lookup = create_small_dataframe(
            self.spark, load_versions, "load long, version int"
        )
        inserted = self._appended(after, through).withColumn(
            "load", self._load_of_row()
        )
        change_sets = [
            inserted.join(version_lookup, "load", "left").withColumn(
                "change", lit("insert")
            )
        ]
        for version in range(after + 1, through + 1):
            if name := self._commits[version].retracted:
                change_columns = {"version": lit(version), "change": lit("retract")}
                change_sets.append(self.retracted([name]).withColumns(change_columns))
        columns = "version", "change", *schemas.RAW.names
        return reduce(DataFrame.union, (df.select(*columns) for df in change_sets))

    def _mark(self, version: int, commit_id: object) -> str:
        digest = sha256(
            f"{self._table.folder.qualified()} {commit_id}".encode()
        ).hexdigest()
        return f"{version}-{digest[:16]}"

    def mark(self, version: int | None = None) -> str | None:
        """Return a token that identifies `version` (default: latest) and is unique to this table."""
        version = self.newest if version is None else version
        if not 0 <= version <= self.newest:
            return None
        commit = self._commits[version]
        return self._mark(version, f"{commit.name} {self._table.written_at(commit)}")

    def is_at(self, version_token: str | None) -> bool:
        """Return whether `version_token` identifies the latest version."""
        return bool(version_token) and version_token == self.mark()

    def changes_since(self, version_token: str | None) -> DataFrame | None:
        """Return the rows appended or retracted since `version_token`.

        Returns None if the token does not belong to this table or the table has been overwritten.
        """
        version = int(version_token.partition("-")[0]) if version_token else -1
        if not version_token or self.mark(version) != version_token:
            return None
        if self._was_replaced_after(version):
            return None
        appended = self._appended(version, self.newest)
        return appended.union(self.retracted(self.retractions(version)))


def retract(
    raw: LoadTable,
    to_retract: DataFrame,
    keys: list[str],
    now: datetime | None = None,
    always: bool = False,
) -> int:
    """Retract the rows matching `to_retract`, which must be unique on `keys`, in a single commit.

    The rows are archived with the non-key columns of `to_retract`. Only the range from the first to
    the last affected segment is rewritten. Returns the number of rows retracted; if that is 0,
    nothing is committed unless `always` is set.
    """
    active_segments = raw.live()
    current_rows = raw.read_segments(active_segments)
    folder = element_at(split("_metadata.file_path", "/"), -2).alias("_folder")
    matches = current_rows.select("*", folder).join(to_retract, keys)
    matches = matches.select(
        *current_rows.columns, *to_retract.drop(*keys).columns, "_folder"
    )
    archive = StagingFolder(
        raw.spark, f"{raw.folder.path}/{_RETRACTIONS_DIR}", "retracted"
    )
    try:
        matches.write.parquet(archive.path)
        archived_rows = raw.spark.read.schema(matches.schema).parquet(archive.path)
        row_count, segment_names = archived_rows.agg(
            count("*"), collect_set("_folder")
        ).first()
        if row_count or always:
            indices = [
                i
                for i, segment in enumerate(active_segments)
                if segment.name in segment_names
            ]
            to_rewrite = (
                active_segments[indices[0] : indices[-1] + 1]
                if indices
                else active_segments[-1:]
            )
            rows = raw.read_segments(to_rewrite)
            remaining = rows.join(to_retract, keys, "left_anti").select(*rows.columns)
            raw.rewrite(to_rewrite, remaining, now, retracted=archive.name)
    finally:
        if all(segment.retracted != archive.name for segment in raw.segments()):
            archive.remove()
    return row_count
