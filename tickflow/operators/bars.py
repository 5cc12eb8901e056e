"""Resample ticks to fixed intervals: volume bars, candles and forward-filled minute prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tickflow.functions.utc import MICROS_PER_MINUTE, period_start, add_micros, utc_date
from tickflow.operators.ticks import filter_valid_ticks
from tickflow.operators.vwap import vwap_metrics, vwap_aggregates

# The length of a bar in the aggregate table, and the sizes of the dashboard's candles.
BAR_MINUTES = 5
BAR_LENGTH = BAR_MINUTES * MICROS_PER_MINUTE
CANDLE_MINUTES = (5, 60, 1440)


def window_bars(ticks: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """Compute VWAP, volume, tick count, low and high per symbol and tumbling window.

    Supports batch and streaming input. Ticks without a timestamp are excluded.
    """
    return (
        ticks.groupBy("symbol", window("timestamp", f"{minutes} minutes"))
        .agg(*vwap_aggregates())
        .select(
            "symbol",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *vwap_metrics(),
        )
    )


def candles(ticks: DataFrame, minutes: int) -> DataFrame:
    """Return the `first` and `last` tick structs, high, low and count per symbol and period."""
    tick = struct("timestamp", "price")
    return (
        filter_valid_ticks(ticks)
        .groupBy(
            "symbol",
            period_start("timestamp", minutes * MICROS_PER_MINUTE).alias(
                "period_start"
            ),
        )
        .agg(
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            count("*").alias("tick_count"),
        )
    )


def ohlc_candles(ticks: DataFrame, sizes: Sequence[int] = CANDLE_MINUTES) -> DataFrame:
    """Compute open, high, low and close for each candle size, given in minutes.

    Ticks are read once: larger candles are rolled up from those of the smallest size.
    """
    min_size = min(sizes)
    if any(size % min_size for size in sizes):
        raise ValueError(f"candle sizes {sizes} are not all multiples of the smallest")
    periods = array(
        *(
            struct(
                lit(size).alias("size_minutes"),
                period_start("period_start", size * MICROS_PER_MINUTE).alias(
                    "period_start"
                ),
            )
            for size in set(sizes)
        )
    )
    return (
        candles(ticks, min_size)
        .select(inline(periods), "symbol", "first", "last", "high", "low", "tick_count")
        .groupBy("size_minutes", "symbol", "period_start")
        .agg(
            F.min("first")["price"].cast("double").alias("open_price"),
            F.max("high").cast("double").alias("high"),
            F.min("low").cast("double").alias("low"),
            F.max("last")["price"].cast("double").alias("close_price"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def minute_price_grid(ticks: DataFrame) -> DataFrame:
    """Return one price per symbol and minute, from each day's first tick to its last.

    Minutes without ticks are forward-filled; `price_timestamp` shows how stale the price is.
    """
    # Ticks are aggregated by minute first, so a window partition has at most 1,440 rows.
    day_window = Window.partitionBy("symbol", utc_date("period_start")).orderBy(
        "period_start"
    )
    last_minute = coalesce(
        add_micros(lead("period_start").over(day_window), -MICROS_PER_MINUTE),
        "period_start",
    )
    minutes = sequence(
        unix_micros("period_start"), unix_micros("until"), lit(MICROS_PER_MINUTE)
    )
    return (
        candles(ticks, 1)
        .withColumn("until", last_minute)
        .select(
            "symbol", "last", "tick_count", posexplode(minutes).alias("age", "micros")
        )
        .select(
            "symbol",
            timestamp_micros("micros").alias("minute_start"),
            col("last.price").cast("double").alias("price"),
            col("last.timestamp").alias("price_timestamp"),
            when(col("age") == 0, col("tick_count")).otherwise(0).alias("tick_count"),
        )
    )
