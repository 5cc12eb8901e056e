"""End-to-end pipeline from landed quote responses to the VWAP table."""

from pyspark.sql import SparkSession

from tickflow import schemas
from tickflow.jobs.rebuild import rebuild_vwap
from tickflow.sources.bus import MAX_BYTES_PER_BATCH, stream_folder
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import append_ticks
from tickflow.sources.responses import stream_responses
from tickflow.sources.tables import create_small_dataframe
from tickflow.streaming.ingest import ingest, publish
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER


def quotes_to_vwap(
    spark: SparkSession,
    response_path: str,
    work_dir: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> int:
    """Publish new responses, ingest the messages, rebuild `vwap` and return its row count.

    `messages`, `quote_errors`, `stock_prices` and the checkpoints are also written under `work_dir`.
    Both streaming stages are checkpointed, so a retry or a later call never counts a response twice.
    Both process a backlog in micro-batches of `bytes_per_batch`.
    """
    message_path = f"{work_dir}/messages"
    raw_path = f"{work_dir}/stock_prices"
    publish(
        stream_responses(spark, response_path, bytes_per_batch),
        message_path,
        f"{work_dir}/quote_errors",
        f"{work_dir}/checkpoints/publish",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()

    if LoadTable(spark, message_path).segments():
        message_stream = stream_folder(spark, message_path, bytes_per_batch)
        ingest(
            message_stream,
            raw_path,
            f"{work_dir}/checkpoints/ingest",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    elif not LoadTable(spark, raw_path).segments():
        append_ticks(
            LoadTable(spark, raw_path), create_small_dataframe(spark, [], schemas.TICK)
        )
    return rebuild_vwap(spark, raw_path, f"{work_dir}/vwap")
