"""Parsing and validation of manual tick exports, in which every field is a string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, trim, when

from tickflow.functions.utc import parse_export_timestamp
from tickflow.schemas import PRICE, TICK_COLUMNS

_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def _trim_to_null(name: str) -> Column:
    trimmed = trim(name)
    return when(trimmed != "", trimmed)


def _null_unless_matches(name: str, pattern: str) -> Column:
    return when(_trim_to_null(name).rlike(pattern), _trim_to_null(name))


def parse_text_ticks(df: DataFrame) -> DataFrame:
    """Add a typed `tick` struct and a rejection `reason`, which is null for valid rows.

    Parsing is strict: decimal commas, currency signs and dates without a time are rejected.
    """
    tick = struct(
        _trim_to_null("symbol").alias("symbol"),
        _null_unless_matches("price", _DECIMAL_PATTERN).try_cast(PRICE).alias("price"),
        _null_unless_matches("volume", _INTEGER_PATTERN)
        .try_cast("long")
        .alias("volume"),
        _trim_to_null("change_percent").alias("change_percent"),
        parse_export_timestamp(_trim_to_null("timestamp")).alias("timestamp"),
    )
    reason = (
        when(isnull("tick.symbol"), "no_symbol")
        .when(isnull("tick.price") | (col("tick.price") <= 0), "bad_price")
        .when(isnull("tick.volume") & _trim_to_null("volume").isNotNull(), "bad_volume")
        .when(isnull("tick.timestamp"), "bad_timestamp")
    )
    return df.withColumn("tick", tick).withColumn("reason", reason)


def converted(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, with the raw table's column types."""
    return parsed.filter(isnull("reason")).select("tick.*")


def select_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return invalid rows with their original text and first matching rejection reason."""
    return parsed.filter(isnotnull("reason")).select(*TICK_COLUMNS, "reason")
