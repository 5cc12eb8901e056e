"""Filtering, ordering and deduplicating ticks."""

import datetime as dt
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tickflow.functions.exact import to_units
from tickflow.functions.utc import utc_date
from tickflow.plans.series import Series
from tickflow.schemas import TICK_COLUMNS

# Break timestamp ties by price so that results do not depend on input order.
TICK_ORDER = ("timestamp", "units")
# Maximum number of incoming ticks for which the 8-byte join keys are broadcast.
MAX_BROADCAST_TICKS = 500_000


def filter_timestamped(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp."""
    return df.filter(col("timestamp").isNotNull())


def filter_valid_ticks(df: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a timestamp and a positive price. Volume is not checked."""
    return filter_timestamped(df).filter(col("symbol").isNotNull() & (col("price") > 0))


def filter_by_dates(ticks: DataFrame, dates: Collection[dt.date]) -> DataFrame:
    """Keep ticks on the given UTC dates. The range predicate lets Parquet scans skip row groups."""
    if not dates:
        return ticks.filter(lit(False))
    start = dt.datetime.combine(min(dates), dt.time.min, dt.UTC)
    end = dt.datetime.combine(max(dates), dt.time.max, dt.UTC)
    timestamp = col("timestamp")
    return ticks.filter(
        timestamp.between(start, end) & utc_date(timestamp).isin(list(dates))
    )


def to_price_units(ticks: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project ticks to `symbol, timestamp, units`, the input schema of the window operators."""
    return ticks.select(
        "symbol", "timestamp", to_units("price").alias("units"), *extra_columns
    )


def to_dated_price_units(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with prices in units and a UTC `date` column."""
    return to_price_units(
        filter_valid_ticks(ticks), utc_date("timestamp").alias("date")
    )


def build_tick_series(
    ticks: DataFrame, *extra_columns: str, behind: int = 0, ahead: int = 0
) -> Series:
    """Build an ordered series of each symbol's ticks across all dates."""
    return Series.of(
        to_price_units(ticks, *extra_columns), ["symbol"], TICK_ORDER, behind, ahead
    )


def expanding_window(series: Series, offset: int) -> WindowSpec:
    """Return a window over a slice's ticks up to `offset` microseconds after the current tick.

    Spark aggregates an expanding frame incrementally but recomputes a sliding frame for each row.
    """
    time_window = series.window.orderBy(unix_micros("timestamp"))
    return time_window.rangeBetween(Window.unboundedPreceding, offset)


def get_last_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return each symbol's last `limit` rows. Spark applies the limit per task before shuffling."""
    descending_window = Window.partitionBy("symbol").orderBy(*map(desc, order_by))
    ranked = df.withColumn("_rank", row_number().over(descending_window))
    return ranked.filter(col("_rank") <= limit).drop("_rank")


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick by event time. Supports streaming DataFrames."""
    latest_tick = F.max(struct("timestamp", "price", "volume", "change_percent"))
    latest = (
        ticks.groupBy("symbol")
        .agg(latest_tick.alias("tick"))
        .select("symbol", "tick.*")
    )
    return latest.select(*TICK_COLUMNS)


def dedup_ticks(raw: DataFrame) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp, keeping the first loaded and counting its copies.

    `conflicting` flags ticks whose duplicates have different prices.
    """
    sort_key = struct(
        "batch_id",
        "price",
        isnull("volume").alias("no_volume"),
        "volume",
        isnull("change_percent").alias("no_change"),
        "change_percent",
    )
    return (
        filter_timestamped(raw)
        .groupBy("symbol", "timestamp")
        .agg(
            F.min(sort_key).alias("kept"),
            F.count("*").alias("copies"),
            (F.min("price") != F.max("price")).alias("conflicting"),
        )
        .select("symbol", "timestamp", "kept.*", "copies", "conflicting")
        .select(*TICK_COLUMNS, "batch_id", "copies", "conflicting")
    )


def find_new_ticks(
    incoming: DataFrame, read_existing: Callable[[Collection[dt.date]], DataFrame]
) -> DataFrame:
    """Return the distinct `incoming` ticks that are not already stored, using null-safe equality.

    `read_existing` must return at least the stored ticks for the requested dates.

    A single aggregation replaces a distinct and an anti join, and collapses heavily duplicated
    ticks on either side before the shuffle. `incoming` is read several times.
    """
    epoch_micros = unix_micros("timestamp")
    aggregates = (
        F.count("*"),
        collect_set(utc_date("timestamp")),
        F.min(epoch_micros),
        F.max(epoch_micros),
    )
    count, dates, *time_bounds = incoming.agg(*aggregates).first()
    in_range = col("timestamp").between(
        *(timestamp_micros(lit(bound or 0)) for bound in time_bounds)
    )
    existing = filter_by_dates(read_existing(dates), dates).filter(in_range)
    if count <= MAX_BROADCAST_TICKS:
        # A micro-batch is a small part of a day, so a semi join avoids shuffling most stored ticks.
        join_key = xxhash64("symbol", "timestamp").alias("key")
        incoming_keys = broadcast(incoming.select(join_key))
        existing = existing.select("*", join_key).join(
            incoming_keys, "key", "left_semi"
        )
    return (
        incoming.select(*TICK_COLUMNS, lit(False).alias("stored"))
        .unionByName(existing.select(*TICK_COLUMNS, lit(True).alias("stored")))
        .groupBy(*TICK_COLUMNS)
        .agg(F.max("stored").alias("stored"))
        .filter(~col("stored"))
        .drop("stored")
    )
