"""Read the landing table of quote service responses written by the poller."""

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.sources.tables import read_table, spread, stream_table


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spread(read_table(spark, path, schemas.QUOTE_RESPONSE), path)


def stream_responses(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    responses = stream_table(
        spark, path, schemas.QUOTE_RESPONSE, bytes_per_batch=bytes_per_batch
    )
    return spread(responses, path)
