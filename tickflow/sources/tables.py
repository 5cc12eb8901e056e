"""Parquet tables that are read and replaced whole."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow.sources.editions import Editions, SnapshotNotFoundError
from tickflow.sources.folders import Folder

REPARTITION_THRESHOLD_BYTES_PER_CORE = 8 * 2**20


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Read plain Parquet or a table written by `overwrite_table`, optionally as of time `at`."""
    store = Editions(spark, path)
    snapshot = store.current_at(at) if at else store.current()
    return spark.read.load(
        f"{path}/{snapshot.folder}" if snapshot else path, "parquet", schema
    )


def read_consistent_snapshots(
    spark: SparkSession, schemas_by_path: Mapping[str, StructType]
) -> list[DataFrame]:
    """Read the latest snapshots of several tables that were all built from the same source.

    Tables are published sequentially, so their latest snapshots are inconsistent during a run and
    after a failed one. The snapshots returned here are always consistent. After one table is
    restored, the others are read at their matching earlier snapshots.
    """
    folders_by_table = {
        path: Editions(spark, path).folders_by_source() for path in schemas_by_path
    }
    for source in reversed(next(iter(folders_by_table.values()))):
        if all(source in folders for folders in folders_by_table.values()):
            snapshots = {
                f"{path}/{folders_by_table[path][source]}": schema
                for path, schema in schemas_by_path.items()
            }
            return [
                spark.read.load(snapshot_path, "parquet", schema)
                for snapshot_path, schema in snapshots.items()
            ]
    raise SnapshotNotFoundError(
        f"no editions of {', '.join(schemas_by_path)} are known to share their source"
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder, a glob of folders or a single file as a stream, oldest file first.

    Micro-batches can be limited by file count or bytes, but always include at least one whole file.
    """
    if not Folder(spark, path).is_folder():
        # The file source requires a directory or a glob, so wrap the name in a glob pattern.
        parent, slash, name = path.rstrip("/").rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    limits = build_rate_limit_options(
        maxFilesPerTrigger=files_per_batch, maxBytesPerTrigger=bytes_per_batch
    )
    return spark.readStream.schema(schema).options(**limits).parquet(path)


def build_rate_limit_options(**limits: int | None) -> dict[str, str]:
    """Convert rate limits to streaming source options, omitting any that are unset."""
    return {option: str(limit) for option, limit in limits.items() if limit}


def spread(rows: DataFrame, path: str) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive parsing.

    Compressed JSON is small relative to its parsing cost. Large tables already have enough input
    splits and are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    folder = Folder(rows.sparkSession, path)
    is_small = (
        folder.exists() and folder.size() < cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
    )
    return rows.repartition(cores) if is_small else rows


def write_counted(rows: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Write rows to a new folder and return the row count, computed in the same pass."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.save(path, file_format)
    return observation.get["rows"]


def overwrite_table(
    rows: DataFrame,
    path: str,
    source: str | None = None,
    now: datetime | None = None,
    audit: Callable[[DataFrame], object] | None = None,
) -> int:
    """Atomically overwrite a table and return the row count.

    The rows are written as a new snapshot, and readers see the previous one until it is published.
    `audit` is called with the staged rows and can block publishing by raising. `source` records
    the snapshot's lineage, and the previous snapshot's retention period starts at `now`.
    """
    spark = rows.sparkSession
    store = Editions(spark, path)
    staging = store.draft()
    try:
        row_count = write_counted(rows, staging.path)
        if audit:
            audit(spark.read.schema(rows.schema).parquet(staging.path))
    except Exception:
        staging.remove()
        raise
    store.publish(staging, source, now)
    return row_count


def get_snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """List each snapshot published by an overwrite or restore, and whether it is still `stored`."""
    store = Editions(spark, path)
    stored_folders = set(store.folder.names())
    records = (
        (*snapshot, snapshot.folder in stored_folders) for snapshot in store.published()
    )
    schema = "number int, published_at timestamp, source string, folder string, stored boolean"
    return create_small_dataframe(spark, records, schema)


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the paths overlap, as overwriting the output would delete or pollute the input."""
    source, target = (
        Folder(spark, path).qualified() + "/" for path in (input_path, output_path)
    )
    if source.startswith(target) or target.startswith(source):
        raise ValueError(f"output {output_path} overlaps input {input_path}")


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
