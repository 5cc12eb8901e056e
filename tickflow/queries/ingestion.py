"""Ingestion queries for quote responses, bus messages and text exports."""

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.functions.exact import decimals_as_doubles
from tickflow.jobs import backfill, chain, publish
from tickflow.operators import audit, messages, quotes
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import import_raw
from tickflow.sources.tables import read_table


def publish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid responses as JSON messages and return the events decoded from them."""
    work_dir = scratch_path(spark, "publish")
    publish.publish_quotes(
        spark,
        inputs.response_path(data_dir),
        f"{work_dir}/messages",
        f"{work_dir}/quote_errors",
    )
    published_df = LoadTable(spark, f"{work_dir}/messages", "text").read("value string")
    return decimals_as_doubles(messages.decode_events(published_df))


def quote_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that produce no event, each with its error reason."""
    return quotes.quote_errors(
        quotes.parse_responses(inputs.responses(spark, data_dir))
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes, empty responses and errors per symbol and hour."""
    return quotes.poll_health(quotes.parse_responses(inputs.responses(spark, data_dir)))


def quotes_to_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from responses through messages and the raw table to the VWAP table."""
    work_dir = scratch_path(spark, "chain")
    chain.quotes_to_vwap(spark, inputs.response_path(data_dir), work_dir)
    return read_table(spark, f"{work_dir}/vwap", schemas.VWAP)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages rejected during ingestion."""
    path = scratch_path(spark, "quarantine")
    backfill.quarantine_messages(spark, inputs.message_path(data_dir), path)
    return read_table(spark, path)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message fields and JSON types seen each day, and whether they are expected."""
    return messages.detect_schema_drift(inputs.messages(spark, data_dir))


def merge_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all messages into a copy of the raw table and return the newly inserted ticks."""
    path = scratch_path(spark, "raw")
    table = import_raw(spark, inputs.raw_path(data_dir), path)
    first_new_load = table.next_load()
    backfill.merge_replayed_messages(spark, inputs.message_path(data_dir), path)
    return decimals_as_doubles(table.read_since(first_new_load, schemas.TICK))


def load_text_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text export into typed ticks and quarantine the rows that fail to parse."""
    work_dir = scratch_path(spark, "text")
    ticks_path = f"{work_dir}/ticks"
    quarantine_path = f"{work_dir}/quarantine"
    backfill.load_text_ticks(
        spark, inputs.text_path(data_dir), ticks_path, quarantine_path
    )
    return decimals_as_doubles(read_table(spark, ticks_path, schemas.TICK))


def delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges lost or redelivered over an unreliable message bus connection."""
    return audit.delivery_faults(inputs.resumed_messages(spark, data_dir))
