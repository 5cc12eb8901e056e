"""Append-only tables with one directory (segment) per load.

    ticks/
        load-143-<tag>/           superseded by the next segment; retained for in-flight readers
        merged-0-143/             loads 0 to 143, compacted; also superseded
        load-144-<tag>/
        merged-0-143_after144.1/  the first rewrite after load 144
        _expired/load-7-<tag>/    empty marker: the segment is now safe for anyone to delete
        _removed/load-7-<tag>/    empty marker: this library deleted the segment

Each segment is written to a hidden staging directory and renamed when complete, so loads are atomic
and nothing is modified in place. As with Spark's streaming checkpoints, the file system must
support atomic rename; object stores that do not are rejected. A rewrite replaces only the segments
it read, so concurrent appends are safe. A job that detects a commit conflict commits nothing.
"""

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickflow.sources.folders import RETENTION, Folder, StagingFolder
from tickflow.sources.tables import create_small_dataframe, stream_table, write_counted

MIN_FILE_BYTES = 4 * 2**20
MAX_FILE_BYTES = 256 * 2**20

_EXPIRED, _REMOVED = "_expired", "_removed"
_TAG_PATTERN = r"[\w.-]+"
_LOAD_PATTERN = re.compile(rf"load-(?P<first>(?P<last>\d+))(-(?P<tag>{_TAG_PATTERN}))?")
_MERGED_PATTERN = re.compile(
    r"merged-(?P<first>\d+)-(?P<last>\d+)(_after(?P<after>\d+)\.(?P<step>\d+))?"
    rf"(_(?P<retracted>retracted-[0-9a-f]+))?(-(?P<tag>{_TAG_PATTERN}))?"
)
_HISTORY_SCHEMA = (
    "first_load long, last_load long, merged boolean, tag string, written_at timestamp,"
    " live boolean, removed_at timestamp"
)


class SchemaMismatchError(ValueError):
    """A batch's columns or types do not match the table schema."""


class CommitConflictError(ValueError):
    """A concurrent job made a conflicting commit first. The table is as that job left it."""


@dataclass(frozen=True)
class Segment:
    """A directory containing loads `first` through `last`."""

    name: str
    first: int
    last: int
    tag: str | None
    merged: bool
    # Logical commit time: the latest load at commit, and the number of rewrites since that load.
    moment: tuple[int, int]
    # The directory containing the rows retracted from this segment, if any.
    retracted: str | None

    @property
    def rank(self) -> tuple:
        return self.last, self.merged, -self.first, self.moment

    def covers(self, other: "Segment") -> bool:
        contains_range = self.first <= other.first and other.last <= self.last
        return self.merged and contains_range and self.rank > other.rank


def _parse_sorted_segments(names: Iterable[str]) -> list[Segment]:
    segments = []
    for name in names:
        if match := _LOAD_PATTERN.fullmatch(name) or _MERGED_PATTERN.fullmatch(name):
            group = match.groupdict().get
            merged = match.re is _MERGED_PATTERN
            first = int(group("first"))
            last = int(group("last"))
            version = int(group("after") or last), int(group("step") or merged)
            segments.append(
                Segment(
                    name, first, last, group("tag"), merged, version, group("retracted")
                )
            )
    return sorted(segments, key=lambda segment: segment.rank)


def get_active_segments(segments: Iterable[Segment]) -> list[Segment]:
    """Return the segments not superseded by any of the others, oldest first."""
    active: list[Segment] = []
    for segment in sorted(segments, key=lambda segment: segment.rank, reverse=True):
        if not (active and active[-1].covers(segment)):
            active.append(segment)
    return active[::-1]


def enforce_schema(rows: DataFrame, stored: StructType, evolve: bool) -> DataFrame:
    """Validate a batch against the table schema and align its column order, without casting values.

    With `evolve`, the batch may add new columns and omit existing ones, which are filled with null.
    """
    actual_types = dict(rows.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in stored}
    new_columns = [name for name in actual_types if name not in expected_types]
    missing_columns = [name for name in expected_types if name not in actual_types]
    errors = [
        f"column {name} is {actual_types[name]}, not {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name, data_type) != data_type
    ]
    if not evolve:
        errors += [f"column {name} is missing" for name in missing_columns]
        errors += [f"column {name} is not in the table" for name in new_columns]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    null_columns = {
        name: lit(None).cast(stored[name].dataType) for name in missing_columns
    }
    return rows.withColumns(null_columns).select(*expected_types, *new_columns)


class LoadTable:
    """An append-only table made up of numbered loads."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_format = file_format
        # Cache the last directory this instance wrote and its schema to avoid reading a footer.
        self._written: tuple[StagingFolder, StructType] | None = None

    def segments(self) -> list[Segment]:
        """List all committed segments, including superseded ones, oldest first."""
        return _parse_sorted_segments(self.folder.names())

    def live(self) -> list[Segment]:
        """List the active segments, oldest first."""
        return get_active_segments(self.segments())

    def given_up(self) -> list[Segment]:
        """List the segments marked as expired, whether or not they have been deleted."""
        return _parse_sorted_segments(
            set(self.folder.names(f"{{{_EXPIRED},{_REMOVED}}}/*"))
        )

    def written_at(self, segment: Segment) -> datetime | None:
        """Return a segment's commit time, even if it has since been deleted."""
        paths = f"{_EXPIRED}/{segment.name}", segment.name
        return next(
            (self.folder.modified_at(p) for p in paths if self.folder.names(p)), None
        )

    def last_load(self) -> int | None:
        return max((segment.last for segment in self.segments()), default=None)

    def next_load(self) -> int:
        last = self.last_load()
        return 0 if last is None else last + 1

    def has(self, tag: str) -> bool:
        """Return whether a write with `tag` was committed, so that a retry can skip it."""
        return any(segment.tag == tag for segment in self.segments())

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows. With `schema`, a table without loads reads as empty instead of failing."""
        return self.read_segments(self.live(), schema)

    def read_since(self, load: int, schema: StructType | None = None) -> DataFrame:
        """Read `load` and all later loads, which must not have expired yet."""
        segments = [s for s in self.segments() if not s.merged and s.first >= load]
        return self.read_segments(segments, schema or self._schema(self.live()))

    def follow(self, schema: StructType) -> DataFrame:
        """Stream complete new loads in order, without duplicates from compaction."""
        return stream_table(self.spark, f"{self.folder.path}/load-*", schema)

    def append(
        self,
        rows: DataFrame,
        *,
        load: int | None = None,
        tag: str | None = None,
        evolve: bool = False,
        keep_empty: bool = True,
    ) -> int:
        """Commit `rows` as the next load, or as `load`, and return the row count.

        An incompatible batch raises SchemaMismatchError before anything is written. `tag` is an
        idempotency key: if it is already in the table, nothing is appended.
        """
        segments = self.segments()
        if tag and any(segment.tag == tag for segment in segments):
            return 0
        min_load = segments[-1].last + 1 if segments else 0
        load = min_load if load is None else load
        if load < min_load:
            raise CommitConflictError(
                f"load {load} is not after the table's last load, {min_load - 1}"
            )
        if segments:
            rows = enforce_schema(rows, self._schema(segments), evolve)

        def resolve_segment_name() -> str:
            if load < self.next_load():
                raise CommitConflictError(
                    f"another job has committed load {load} to {self.folder.path}"
                )
            return f"load-{load}"

        return self._commit(rows, resolve_segment_name, tag, keep_empty)

    def replace(
        self, rows: DataFrame, *, tag: str | None = None, discard_own: bool = False
    ) -> int:
        """Replace all loads with `rows` and return the row count.

        `discard_own` deletes this instance's previous write; use it only without other readers.
        """
        previous_write = self._written
        row_count = self._commit(rows, lambda: f"merged-0-{self.next_load()}", tag)
        if discard_own and previous_write:
            previous_write[0].remove()
        return row_count

    def rewrite(
        self,
        segments: list[Segment],
        rows: DataFrame,
        now: datetime | None = None,
        retracted: str | None = None,
    ) -> int:
        """Replace consecutive active segments with `rows` and return the row count.

        Concurrent appends are preserved. Raises CommitConflictError if any of the segments is no
        longer active. Retention starts at `now`, which defaults to the time of the rewrite.
        """
        first, last = segments[0].first, segments[-1].last

        def resolve_segment_name() -> str:
            committed = self.segments()
            if {
                s
                for s in get_active_segments(committed)
                if s.last >= first and s.first <= last
            } != {*segments}:
                raise CommitConflictError(
                    f"another job has rewritten loads {first} to {last}"
                )
            latest_load, rewrite_count = max(segment.moment for segment in committed)
            suffix = (
                ""
                if (latest_load, rewrite_count) == (last, 0)
                else f"_after{latest_load}.{rewrite_count + 1}"
            )
            return f"merged-{first}-{last}{suffix}" + (
                f"_{retracted}" if retracted else ""
            )

        return self._commit(rows, resolve_segment_name, now=now)

    def pending(self) -> list[Segment]:
        """List the loads that have not been compacted."""
        return [segment for segment in self.live() if not segment.merged]

    def compact(self, now: datetime | None = None, always: bool = False) -> bool:
        """Compact each run of consecutive `pending` loads without rereading compacted data."""
        runs = (
            list(run)
            for merged, run in groupby(self.live(), lambda s: s.merged)
            if not merged
        )
        return sum(self.pack(run, now, always) for run in runs) > 0

    def pack(
        self, run: list[Segment], now: datetime | None = None, always: bool = False
    ) -> bool:
        """Coalesce segments into fewer files without a shuffle; return whether they were rewritten.

        The rewrite is skipped if it would not reduce the file count, unless `always` is set.
        """
        df = self.read_segments(run)
        file_count = len(df.inputFiles())
        target_file_count = self._file_count(run, file_count)
        if target_file_count >= file_count and not always:
            return False
        self.rewrite(run, df.coalesce(target_file_count), now)
        return True

    def expired(
        self, retention: timedelta = RETENTION, now: datetime | None = None
    ) -> list[str]:
        """List the paths of segments superseded more than `retention` ago, which no reader needs.

        The latest tagged segment is always excluded: a stream that stopped just after writing it
        checks for its tag on restart.
        """
        cutoff = (now or datetime.now(UTC)) - retention
        segments = self.segments()
        old_merges = [
            s for s in segments if s.merged and self.folder.modified_at(s.name) < cutoff
        ]
        latest_tagged = next(
            (segment for segment in reversed(segments) if segment.tag), None
        )
        return [
            self._path(segment)
            for segment in segments
            if segment != latest_tagged
            and any(merged.covers(segment) for merged in old_merges)
        ]

    def remove_expired(
        self, retention: timedelta = RETENTION, now: datetime | None = None
    ) -> list[str]:
        """Delete the `expired` segments written by this process and return their paths.

        Each expiry and deletion is recorded first, so the history stays complete regardless of who
        deletes the rest. Table readers never open superseded segments, so interruption is safe.
        """
        now, removed_paths = now or datetime.now(UTC), []
        for segment in _parse_sorted_segments(
            path.rpartition("/")[2] for path in self.expired(retention, now)
        ):
            self.folder.stamp(f"{_EXPIRED}/{segment.name}", self.written_at(segment))
            if owned_folder := StagingFolder.signed(
                self.spark, self.folder.path, segment.name
            ):
                self.folder.stamp(f"{_REMOVED}/{segment.name}", now)
                owned_folder.remove()
                removed_paths.append(owned_folder.path)
        return removed_paths

    def history(self) -> DataFrame:
        """Return the audit trail: each segment's write time, deletion time and active status."""
        stored = self.segments()
        removed = set(_parse_sorted_segments(self.folder.names(f"{_REMOVED}/*")))
        active = set(get_active_segments(stored))

        def to_history_row(s: Segment) -> tuple:
            removed_at = (
                self.folder.modified_at(f"{_REMOVED}/{s.name}")
                if s in removed
                else None
            )
            return (
                s.first,
                s.last,
                s.merged,
                s.tag,
                self.written_at(s),
                s in active,
                removed_at,
            )

        segments = sorted({*stored, *self.given_up()}, key=lambda segment: segment.rank)
        return create_small_dataframe(
            self.spark, map(to_history_row, segments), _HISTORY_SCHEMA
        )

    def _file_count(self, segments: list[Segment], current_file_count: int) -> int:
        """Choose a file count that favors large files but keeps small rewrites parallel."""
        total_bytes = sum(self.folder.size(segment.name) for segment in segments)
        cores = self.spark.sparkContext.defaultParallelism
        parallelism = min(cores, total_bytes // MIN_FILE_BYTES, current_file_count // 2)
        return max(1, parallelism, math.ceil(total_bytes / MAX_FILE_BYTES))

    def _path(self, segment: Segment) -> str:
        return f"{self.folder.path}/{segment.name}"

    def _schema(self, segments: list[Segment]) -> StructType:
        """Return the latest segment's schema, which includes the columns of all earlier ones."""
        if not segments:
            raise FileNotFoundError(f"{self.folder.path} holds no load")
        latest_path = self._path(segments[-1])
        if self._written and self._written[0].path == latest_path:
            return self._written[1]
        return self.spark.read.load(latest_path, self.file_format).schema

    def read_segments(
        self, segments: list[Segment], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given segments, whether active or superseded."""
        schema = schema or self._schema(segments)
        if not segments:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.load(
            list(map(self._path, segments)), self.file_format, schema
        )

    def staging(self) -> StagingFolder:
        """Return a hidden staging directory to write to and then commit with `adopt`."""
        self.folder.require_atomic_rename()
        return StagingFolder(self.spark, self.folder.path, "_writing")

    @staticmethod
    def adopt(staging: StagingFolder, name: str, now: datetime | None = None) -> None:
        staging.sign(name)
        if now:
            staging.stamp("", now)
        staging.rename(name)

    def _commit(
        self,
        rows: DataFrame,
        name: Callable[[], str],
        tag: str | None = None,
        keep_empty: bool = True,
        now: datetime | None = None,
    ) -> int:
        """Stage and commit rows, calling `name` after the write to allow for concurrent commits."""
        if tag and not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        staging = self.staging()
        try:
            row_count = write_counted(rows, staging.path, self.file_format)
            final_name = name()
        except Exception:
            staging.remove()
            raise
        if row_count or keep_empty:
            self.adopt(staging, f"{final_name}-{tag}" if tag else final_name, now)
            self._written = staging, rows.schema
        else:
            staging.remove()
        return row_count
