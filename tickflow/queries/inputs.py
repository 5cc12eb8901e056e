"""Paths and readers for the input tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.sources.bus import read_archive, stream_archive
from tickflow.sources.raw import read_raw
from tickflow.sources.responses import read_responses
from tickflow.sources.tables import read_table

# Default timestamp for splitting history into initial data and later arrivals.
CUTOFF = dt.datetime(2025, 3, 18, 13, 35, tzinfo=dt.UTC)


def raw_path(data_dir: str) -> str:
    return f"{data_dir}/stock_prices.parquet"


def message_path(data_dir: str) -> str:
    return f"{data_dir}/tick_messages.parquet"


def response_path(data_dir: str) -> str:
    return f"{data_dir}/quote_responses.parquet"


def text_path(data_dir: str) -> str:
    return f"{data_dir}/text_ticks.parquet"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, raw_path(data_dir))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, message_path(data_dir))


def resumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, f"{data_dir}/resumed_messages.parquet")


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_archive(spark, message_path(data_dir))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, response_path(data_dir))


def text_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, text_path(data_dir), schemas.TEXT_TICK)


def venue_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/venue_ticks.parquet", schemas.VENUE_TICK)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/tick_reviews.parquet", schemas.TICK_REVIEW)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/watchlist.parquet", schemas.WATCHLIST)
