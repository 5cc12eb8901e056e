"""Raw table activity metrics: exact counts for one run, and estimates from daily sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tickflow.functions.exact import percent
from tickflow.functions.utc import period_start, utc_date
from tickflow.operators.bars import BAR_LENGTH
from tickflow.operators.spikes import is_spike
from tickflow.operators.ticks import filter_timestamped

# 2**15 registers give a standard error of about 0.6% in 16 KB.
SKETCH_BITS = 15
_SKETCH_COLUMNS = ("symbols", "windows", "ticks")


def daily_sketches(ticks: DataFrame) -> DataFrame:
    """Return each day's row count and HyperLogLog sketches of its symbols, windows and ticks."""
    key_hashes = (
        xxhash64("symbol"),
        xxhash64("symbol", period_start("timestamp", BAR_LENGTH)),
        xxhash64("symbol", "timestamp"),
    )
    return (
        filter_timestamped(ticks)
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key_hash, SKETCH_BITS).alias(name)
                for name, key_hash in zip(_SKETCH_COLUMNS, key_hashes, strict=True)
            ),
        )
    )


def estimate_activity_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols, windows and ticks per day, per week and overall.

    `sketches` is the output of `daily_sketches`.
    """
    periods = expr(
        "map('day', date, 'week', date_sub(date, weekday(date)), 'all', NULL)"
    )
    return (
        sketches.select("*", explode(periods).alias("period", "start"))
        .groupBy("period", "start")
        .agg(
            coalesce("start", F.min("date")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
        .drop("start")
    )


def run_summary(raw: DataFrame, spikes: DataFrame) -> DataFrame:
    """Return one row of exact counts: events, trading days, symbols, windows, spikes and loads."""
    window_counts = spikes.groupBy(
        "symbol", period_start("timestamp", BAR_LENGTH).alias("window_start")
    ).agg(count("*").alias("events"), count_if(is_spike()).alias("spikes"))
    # Union the daily counts with the batch IDs so one small final aggregation covers both.
    daily_counts = window_counts.groupBy(
        "symbol", utc_date("window_start").alias("date")
    ).agg(
        F.sum("events").alias("events"),
        count("window_start").alias("windows"),
        F.sum("spikes").alias("spikes"),
    )
    combined = daily_counts.unionByName(
        raw.select("batch_id").distinct(), allowMissingColumns=True
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    return combined.agg(
        sum_or_zero("events"),
        count_distinct("date").alias("trading_days"),
        count_distinct("symbol").alias("symbols"),
        sum_or_zero("windows"),
        sum_or_zero("spikes"),
        percent(F.sum("spikes"), F.sum("events"), 1).alias("spike_pct"),
        count("batch_id").alias("loads"),
    )
