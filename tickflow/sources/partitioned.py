"""Raw ticks partitioned as `date=.../symbol=...` for lookups.

A partitioned table is either a copy written and refreshed by batch jobs, or the sink of a single
stream whose `_spark_metadata` log lists the committed files; see `streamed`.
"""

import datetime as dt
import re
from contextlib import AbstractContextManager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    sha2,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tickflow import schemas
from tickflow.functions.utc import utc_date
from tickflow.session import overridden
from tickflow.sources import streamed
from tickflow.sources.folders import Folder
from tickflow.sources.tables import create_small_dataframe, stream_table

PARTITION_COLUMNS = ("date", "symbol")
# Symbols that are not valid partition values are hashed; this column keeps the original.
_FULL_SYMBOL_COLUMN = "full_symbol"
# True for the single tombstone row in a partition whose ticks have all been removed.
_TOMBSTONE_COLUMN = "emptied"
_STORED_SCHEMA = StructType(
    [field for field in schemas.RAW if field.name not in PARTITION_COLUMNS]
    + [
        StructField(_FULL_SYMBOL_COLUMN, StringType()),
        StructField(_TOMBSTONE_COLUMN, BooleanType()),
    ]
    + [schemas.RAW[name] for name in PARTITION_COLUMNS]
)
# Escaping can triple a symbol's length, and file systems limit names to 255 bytes.
_MAX_SYMBOL_BYTES = 80
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SECONDS_PER_DAY = 24 * 60 * 60

_STREAM_LOG = "_spark_metadata"
_SOURCES = "_sources"
# Matches partition directories, output committer markers and checksum files.
_WRITER_FILE_PATTERN = re.compile(
    rf"date=.+|(?!{_STREAM_LOG})_.+|\.spark-staging-.+|\..+\.crc"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# On `file:` paths Hadoop writes a checksum file for each of the thousands of data files, which
# takes a third of the write time. Parquet pages already have their own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def prepare_partitioned_rows(raw_df: DataFrame) -> DataFrame:
    """Derive the partition columns for writing: the timestamp's UTC date and a path-safe symbol.

    Rebalancing produces one file per partition, except that skewed ones are split across tasks.
    """
    symbol = col("symbol")
    is_too_long = octet_length(symbol) > _MAX_SYMBOL_BYTES
    needs_hash = is_too_long | symbol.contains("\0") | (symbol == _NULL_PARTITION)
    columns = {
        "date": utc_date("timestamp"),
        "symbol": when(needs_hash, sha2(symbol, 256)).otherwise(symbol),
        _FULL_SYMBOL_COLUMN: when(needs_hash, symbol),
    }
    return raw_df.withColumns(columns).hint("rebalance", *PARTITION_COLUMNS)


def use_small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Spread even small partitioned writes across all cores, as opening files is the main cost."""
    return overridden(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 2**12
    )


def is_partitioned_table(folder: Folder) -> bool:
    return bool(folder.names(f"{{{_STREAM_LOG},{_SOURCES}}}"))


def is_streaming_table(folder: Folder) -> bool:
    return bool(folder.names(_STREAM_LOG))


def _to_raw_rows(stored_df: DataFrame, *extra_columns: str) -> DataFrame:
    ticks_df = stored_df.filter(isnull(_TOMBSTONE_COLUMN))
    original_symbol = coalesce(_FULL_SYMBOL_COLUMN, "symbol")
    return ticks_df.withColumn("symbol", original_symbol).select(
        *schemas.RAW.names, *extra_columns
    )


def read_streamed_raw(table: Folder, since: int = 0) -> DataFrame:
    """Return `streamed.read_stored_rows` as raw rows, without applying corrections."""
    return _to_raw_rows(
        streamed.read_stored_rows(table, _STORED_SCHEMA, since), "written_at", "file"
    )


def stream_table_files(
    spark: SparkSession, path: str, bytes_per_batch: int
) -> DataFrame:
    """Stream the files of a streaming table, with all columns as stored."""
    schema = StructType([*schemas.BUS_POSITION, *_STORED_SCHEMA])
    return stream_table(spark, path, schema, bytes_per_batch=bytes_per_batch)


def follow(spark: SparkSession, path: str) -> DataFrame:
    """Stream the complete micro-batches of a streaming table in order."""
    return _to_raw_rows(spark.readStream.schema(_STORED_SCHEMA).parquet(path))


def _write(
    raw_df: DataFrame, path: str, source: str | None, overwrite_mode: str
) -> None:
    folder = Folder(raw_df.sparkSession, path)
    if folder.is_file() or not all(map(_WRITER_FILE_PATTERN.fullmatch, folder.names())):
        raise FileExistsError(
            f"{path} holds something other than such a copy; not replacing it"
        )
    writer = (
        prepare_partitioned_rows(raw_df)
        .write.mode("overwrite")
        .partitionBy(*PARTITION_COLUMNS)
    )
    with use_small_shuffle_partitions(raw_df.sparkSession):
        writer.options(
            partitionOverwriteMode=overwrite_mode, **_NO_CHECKSUM_FILES
        ).parquet(path)
    folder.mark(
        f"{_SOURCES}/{len(folder.names(f'{_SOURCES}/[0-9]*')):012}_{source or ''}"
    )


def _with_tombstone_flag(df: DataFrame, emptied: bool | None = None) -> DataFrame:
    return df.withColumn(_TOMBSTONE_COLUMN, lit(emptied).cast("boolean"))


def write_partitioned(raw_df: DataFrame, path: str, source: str | None = None) -> None:
    """Overwrite the table at `path` with `raw_df`. `source` records where the data came from."""
    _write(_with_tombstone_flag(raw_df), path, source, "static")


def overwrite_partitions(
    raw_df: DataFrame,
    path: str,
    source: str | None = None,
    emptied: DataFrame | None = None,
) -> None:
    """Overwrite the partitions present in `raw_df`, leaving all others untouched.

    `emptied` lists additional (date, symbol) partitions that no longer have ticks. Spark cannot
    overwrite a partition with no rows, so each gets one tombstone row with a null price, which
    lookups filter out.
    """
    df = _with_tombstone_flag(raw_df)
    if emptied is not None:
        midnight = timestamp_seconds(unix_date("date").cast("long") * _SECONDS_PER_DAY)
        tombstones_df = _with_tombstone_flag(
            emptied.select("symbol", midnight.alias("timestamp")), True
        )
        df = df.unionByName(tombstones_df, allowMissingColumns=True)
    _write(df, path, source, "dynamic")


def get_last_source(spark: SparkSession, path: str) -> str | None:
    """Return the `source` of the last completed write."""
    latest_marker = max(Folder(spark, path).names(f"{_SOURCES}/[0-9]*"), default="")
    return latest_marker.partition("_")[2] or None


def _get_last_batch_id(folder: Folder, log_dir: str) -> int:
    return max(
        (int(name.partition(".")[0]) for name in folder.names(f"{log_dir}/[0-9]*")),
        default=-1,
    )


def require_matching_checkpoint(table: Folder, checkpoint: Folder) -> None:
    """Raise if the table was not written from this checkpoint.

    Otherwise Spark's file sink would hide the existing rows, or treat new micro-batches as replays
    of those in its log and silently drop them.
    """
    if table.is_file() or (table.names() and not is_streaming_table(table)):
        raise FileExistsError(
            f"{table.path} holds something other than a streamed table"
        )
    last_committed, last_started = (
        _get_last_batch_id(checkpoint, log_dir) for log_dir in ("commits", "offsets")
    )
    if not last_committed <= _get_last_batch_id(table, _STREAM_LOG) <= last_started:
        raise ValueError(
            f"{table.path} was not written from the checkpoint {checkpoint.path}"
        )


def lookup_ticks(
    spark: SparkSession,
    path: str,
    date: dt.date | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Read ticks, optionally filtered by date and/or symbol, scanning only matching partitions.

    The schema is explicit because inference would read the ticker `0700` as the number 700.
    """
    folder = Folder(spark, path)
    reader = spark.read.schema(_STORED_SCHEMA)
    symbol_hash = sha256((symbol or "").encode()).hexdigest()
    corrections = []
    if is_streaming_table(folder):
        corrections = streamed.list_corrections(spark, folder.path)
        # Listing the directories would also pick up files from failed micro-batches.
        stored_df = streamed.read_stored_rows(folder, _STORED_SCHEMA)
    else:
        # Spark escapes some characters in partition paths. Use a wildcard for any that might be
        # escaped; the partition filter below enforces the exact match.
        symbol_glob = (
            f"{{{re.sub('[^A-Za-z0-9]+', '*', symbol)},{symbol_hash}}}"
            if symbol
            else "*"
        )
        pattern = f"date={date or '*'}/symbol={symbol_glob}"
        if not folder.names(pattern):
            return create_small_dataframe(spark, [], schemas.RAW)
        # By default Spark launches one task per directory, which costs more than the listing.
        parallelism = min(
            int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
            2 * spark.sparkContext.defaultParallelism,
        )
        with overridden(spark, _LISTING_PARALLELISM_KEY, parallelism):
            stored_df = reader.option("basePath", path).parquet(f"{path}/{pattern}")
    if symbol is not None:
        stored_df = stored_df.filter(col("symbol").isin(symbol, symbol_hash))
    ticks_df = streamed.corrected(_to_raw_rows(stored_df), folder.path, corrections)
    if date is not None:
        ticks_df = ticks_df.filter(col("date") == date)
    return ticks_df if symbol is None else ticks_df.filter(col("symbol") == symbol)
