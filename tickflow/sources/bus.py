"""Readers and writers for the message bus: a message directory or a Kafka-compatible topic.

All readers return the columns of `schemas.MESSAGE`. The topic functions require Spark's Kafka
connector on the classpath.

Streams can be rate-limited per micro-batch, so a backlog after an outage is processed in bounded,
independently committed batches instead of one large batch that may never complete.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickflow import schemas
from tickflow.sources.loads import LoadTable
from tickflow.sources.tables import (
    build_rate_limit_options,
    read_table,
    spread,
    stream_table,
)

CONNECTOR = "kafka"
# Rate limits that keep a micro-batch to a few minutes on a small cluster.
MAX_BYTES_PER_BATCH = 2**30
MAX_MESSAGES_PER_BATCH = 10_000_000


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages from a Parquet archive of the bus or from any quarantine table."""
    table = LoadTable(spark, path)
    read_fn = table.read if table.segments() else partial(read_table, spark, path)
    return spread(read_fn(schemas.MESSAGE).select(*schemas.MESSAGE.names), path)


def stream_archive(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from a Parquet archive, including their bus partition and offset."""
    messages = stream_table(
        spark, path, schemas.MESSAGE, files_per_batch, bytes_per_batch
    )
    return spread(messages, path)


def _lines_to_messages(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        lit(None).cast("long").alias("bus_partition"),
        lit(None).cast("long").alias("bus_offset"),
        col("_metadata.file_modification_time").alias("enqueued_at"),
        "value",
    )


def stream_folder(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of text files with one message per line."""
    reader = spark.readStream.options(
        **build_rate_limit_options(maxBytesPerTrigger=bytes_per_batch)
    )
    return _lines_to_messages(reader.text(path, recursiveFileLookup=True))


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages from a directory of text files."""
    return _lines_to_messages(spark.read.text(path, recursiveFileLookup=True))


def publish_to_folder(messages: DataFrame, path: str, tag: str | None = None) -> int:
    """Append each row's `value` to a message directory, one per line, and return the row count.

    The write is atomic. Nothing is appended if the input is empty or `tag` was already committed.
    """
    table = LoadTable(messages.sparkSession, path, "text")
    return table.append(messages.select("value"), tag=tag, keep_empty=False)


def kafka_records_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return kafka_df.select(
        col("partition").cast("long").alias("bus_partition"),
        col("offset").alias("bus_offset"),
        col("timestamp").alias("enqueued_at"),
        col("value").cast("string").alias("value"),
    )


def build_kafka_options(
    spark: SparkSession, servers: str, topic: str, messages_per_batch: int | None = None
) -> dict[str, str]:
    """Build the Kafka connector options for reading a topic from the earliest offsets."""
    return build_rate_limit_options(maxOffsetsPerTrigger=messages_per_batch) | {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Parallelize parsing: a topic often has far fewer partitions than the cluster has cores.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    messages_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream messages from a topic. `options`, such as credentials, are passed to the connector."""
    kafka_options = (
        build_kafka_options(spark, servers, topic, messages_per_batch) | options
    )
    return kafka_records_to_messages(
        spark.readStream.format(CONNECTOR).options(**kafka_options).load()
    )


def publish_to_topic(
    messages: DataFrame, servers: str, topic: str, **options: str
) -> None:
    """Publish each row's `value` to a topic with at-least-once delivery."""
    kafka_options = {"kafka.bootstrap.servers": servers, "topic": topic} | options
    messages.select("value").write.format(CONNECTOR).mode("append").options(
        **kafka_options
    ).save()
