"""Streams that publish landed quote responses to the bus and ingest messages into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, isnotnull, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.utc import utc_date
from tickflow.jobs.backfill import insert_missing_ticks
from tickflow.jobs.maintenance import compact_when_due
from tickflow.jobs.publish import publish_parsed
from tickflow.operators.messages import (
    accepted,
    parse_valid_ticks,
    parse_messages,
    rejected,
)
from tickflow.operators.quotes import parse_responses
from tickflow.plans.scratch import cached
from tickflow.schemas import QUARANTINED, TICK_COLUMNS
from tickflow.sources import partitioned
from tickflow.sources.folders import Folder
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import DateIndex, append_ticks, add_load_metadata
from tickflow.streaming.runner import DEFAULT_TRIGGER, start, build_stream_writer


def publish(
    responses: DataFrame,
    message_path: str,
    error_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish each valid response once as it arrives, and write the rest to the error table."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        publish_parsed(batch_df, message_path, error_path, tag)

    error_table = LoadTable(responses.sparkSession, error_path)
    return start(
        parse_responses(responses), write_batch, error_table, checkpoint, trigger
    )


def ingest(
    messages: DataFrame,
    raw_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    quarantine_path: str | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Append the valid messages of each micro-batch to the raw table as one load.

    There is no watermark, so late ticks are always stored. Invalid messages are dropped, or written
    to `quarantine_path` with their rejection reason. If `compact_every` is set, the stream compacts
    the table after that many loads and deletes its own directories once their retention expires.
    """
    spark = messages.sparkSession
    raw_table = LoadTable(spark, raw_path)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if compact_every:
            compact_when_due(raw_table, compact_every)
        if quarantine_path is None:
            append_ticks(raw_table, accepted(batch_df), tag)
            return
        with cached(batch_df):
            LoadTable(spark, quarantine_path).append(
                rejected(batch_df), tag=tag, keep_empty=False
            )
            append_ticks(raw_table, accepted(batch_df), tag)

    parsed_df = parse_messages(messages)
    if quarantine_path is None:
        parsed_df = parsed_df.drop("value", "enqueued_at")
    return start(parsed_df, write_batch, raw_table, checkpoint, trigger)


def ingest_partitioned(
    messages: DataFrame, raw_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append the valid messages to a raw table partitioned by date and symbol.

    Spark's file sink writes files to their final location, then commits them to the metadata log
    that readers use. No directory is renamed, so the table can be on object storage, and a replayed
    micro-batch that is already in the log is skipped. The load ID is the batch timestamp in
    milliseconds, which the checkpoint preserves for replays. The table is tied to this checkpoint.
    """
    spark = messages.sparkSession
    partitioned.require_matching_checkpoint(
        Folder(spark, raw_path), Folder(spark, checkpoint)
    )
    ticks = add_load_metadata(
        parse_valid_ticks(messages), unix_millis(current_timestamp())
    )
    writer = build_stream_writer(
        partitioned.prepare_partitioned_rows(ticks), checkpoint, trigger
    )
    with partitioned.use_small_shuffle_partitions(spark):
        return writer.start(
            raw_path, "parquet", partitionBy=list(partitioned.PARTITION_COLUMNS)
        )


def quarantine_partitioned(
    messages: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Quarantine the messages that `ingest_partitioned` drops, partitioned by date and reason.

    The date is the UTC day on which the message was enqueued. A file sink commits to one table, so
    this is a separate stream with its own checkpoint, and can also be started long after ingestion.
    """
    spark = messages.sparkSession
    partitioned.require_matching_checkpoint(
        Folder(spark, path), Folder(spark, checkpoint)
    )
    invalid_df = parse_messages(messages).filter(isnotnull("reason"))
    quarantine_df = invalid_df.withColumn("date", utc_date("enqueued_at")).select(
        *QUARANTINED.names
    )
    writer = build_stream_writer(
        quarantine_df.hint("rebalance", "date", "reason"), checkpoint, trigger
    )
    return writer.start(path, "parquet", partitionBy=["date", "reason"])


def ingest_distinct(
    messages: DataFrame,
    raw_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Ingest messages like `ingest`, but deduplicate the ticks.

    Ticks are deduplicated against the table itself. Streaming state would have to evict old ticks
    or grow unbounded, and would shuffle all duplicates of a tick to one task. Each micro-batch
    scans only the directories that contain its dates, and reads only its own time range from them.
    """
    raw_table = LoadTable(messages.sparkSession, raw_path)
    date_index = DateIndex(raw_table)

    def write_batch(ticks: DataFrame, tag: str) -> None:
        if compact_every:
            compact_when_due(raw_table, compact_every)
        insert_missing_ticks(raw_table, ticks, tag, date_index)

    return start(
        parse_valid_ticks(messages).select(*TICK_COLUMNS),
        write_batch,
        raw_table,
        checkpoint,
        trigger,
    )
