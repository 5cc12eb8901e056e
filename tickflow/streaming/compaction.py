"""Online compaction of the date-partitioned raw table while a stream writes to it."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tickflow.sources import partitioned, streamed
from tickflow.sources.folders import Folder
from tickflow.sources.streamed_versions import StreamedVersions
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER, build_stream_writer

# Maximum bytes copied per micro-batch. Each one adds a file to every partition it has rows for.
MAX_BYTES_PER_STEP = 2**40


def compact_streaming_table(
    spark: SparkSession, path: str, step_bytes: int = MAX_BYTES_PER_STEP
) -> bool:
    """Compact new loads into one file per partition. Return False if there are none.

    A second stream reads the ingest stream's log into its own file sink, so Spark tracks what was
    copied and an interruption never loses or duplicates rows. Readers switch to the compacted
    files once the copy is complete and stop opening the small ones. No row or version changes.
    """
    table = Folder(spark, path)
    position = StreamedVersions(spark, path).position
    if position.load <= streamed.get_compaction_position(table).load:
        return False
    compacted_path = f"{table.path}/{streamed.COMPACTED}"
    checkpoint = f"{table.path}/{streamed.COMPACTION}"
    partitioned.require_matching_checkpoint(
        Folder(spark, compacted_path), Folder(spark, checkpoint)
    )
    df = partitioned.stream_table_files(spark, table.path, step_bytes)
    df = df.withColumn("written_at", streamed.file_modification_time())
    partition_cols = list(partitioned.PARTITION_COLUMNS)
    writer = build_stream_writer(
        df.hint("rebalance", *partition_cols), checkpoint, AVAILABLE_NOW_TRIGGER
    )
    with partitioned.use_small_shuffle_partitions(spark):
        query = writer.start(compacted_path, "parquet", partitionBy=partition_cols)
    query.awaitTermination()
    streamed.mark_compacted(table, position)
    return True


def count_rows_and_files(table: Folder, max_load_id: int) -> tuple[int, int]:
    """Count the rows written up to and including `max_load_id`, and the files read for them."""
    df = partitioned.read_streamed_raw(table).filter(col("batch_id") <= max_load_id)
    return tuple(df.agg(count("*"), count_distinct("file")).first())
