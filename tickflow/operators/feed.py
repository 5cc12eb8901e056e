"""Feed health metrics derived from stored ticks: gaps, stale quotes and watchlist coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lag,
    lit,
    when,
)

from tickflow.functions.exact import from_units, int_div
from tickflow.functions.utc import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    utc_date,
)
from tickflow.operators.ticks import TICK_ORDER, to_price_units, filter_timestamped
from tickflow.plans.scratch import materialize
from tickflow.plans.series import FrameExtent, Series, total

# How often a symbol is polled, in microseconds.
POLL_INTERVAL = MICROS_PER_MINUTE


def feed_gaps(ticks: DataFrame, poll_interval: int = POLL_INTERVAL) -> DataFrame:
    """Find gaps in each symbol's ticks that last more than two polling intervals.

    `same_date` distinguishes outages from overnight or weekend gaps.
    """
    gap_threshold = 2 * poll_interval
    # A gap cannot fit inside a threshold-sized bucket, so only its first and last ticks matter.
    # Rows per symbol are then bounded by the time range rather than the tick count.
    buckets = (
        filter_timestamped(ticks)
        .groupBy("symbol", period_start("timestamp", gap_threshold))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
    )
    gap_start = lag("last").over(Window.partitionBy("symbol").orderBy("gap_end"))
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        buckets.select("symbol", gap_start.alias("gap_start"), "gap_end")
        .filter(gap_micros > gap_threshold)
        .withColumns(
            {
                "gap_seconds": gap_micros / MICROS_PER_SECOND,
                "missed_polls": int_div(gap_micros, poll_interval) - 1,
                "same_date": utc_date("gap_start") == utc_date("gap_end"),
            }
        )
    )


def stale_quote_runs(ticks: DataFrame, min_ticks: int = 5) -> DataFrame:
    """Find runs of at least `min_ticks` polls with equal price and volume, ignoring duplicates."""
    series = Series.of(
        to_price_units(filter_timestamped(ticks), "volume"),
        ["symbol"],
        [*TICK_ORDER, "volume"],
        behind=1,
        ahead=1,
    )

    def equals_lag(name: str, offset: int) -> Column:
        return col(name).eqNullSafe(lag(name, offset).over(series.window))

    matches_previous = equals_lag("units", 1) & equals_lag("volume", 1)
    flagged = series.annotate(
        position=series.position,
        starts=~matches_previous,
        is_copy=matches_previous & equals_lag("timestamp", 1),
        goes_on=equals_lag("units", -1) & equals_lag("volume", -1),
    )
    # Most quotes change with every poll, so filter those out before numbering the runs.
    in_run = ~col("starts") | col("goes_on") | lit(min_ticks <= 1)
    run_ticks = flagged.filter(in_run & ~col("is_copy"))
    return (
        series.narrowed(run_ticks, "timestamp", "units", "volume", "starts")
        .running(FrameExtent.CURRENT, run=total(col("starts").cast("long")))
        .groupBy("symbol", "run", "units", "volume")
        .agg(
            F.min("timestamp").alias("run_start"),
            F.max("timestamp").alias("run_end"),
            count("*").alias("tick_count"),
        )
        .filter(col("tick_count") >= min_ticks)
        .select(
            "symbol",
            "run_start",
            "run_end",
            "tick_count",
            from_units("units").alias("price"),
            "volume",
        )
    )


def watchlist_coverage(watchlist: DataFrame, ticks: DataFrame) -> DataFrame:
    """Report coverage per watched or stored symbol, with trading days missed since it was added.

    A trading day is a date on which any symbol has a tick.
    """
    symbol_days = materialize(
        filter_timestamped(ticks)
        .groupBy("symbol", utc_date("timestamp").alias("date"))
        .agg(count("*").alias("ticks"), F.max("timestamp").alias("last")),
        "symbol-days",
    )
    # The collected arrays stay small because they hold one entry per date.
    trading_dates = symbol_days.agg(collect_set("date")).scalar()
    symbol_stats = symbol_days.groupBy("symbol").agg(
        F.sum("ticks").alias("ticks"),
        collect_list("date").alias("dates"),
        F.max("last").alias("last_timestamp"),
    )
    watched = watchlist.groupBy("symbol").agg(
        lit(True).alias("listed"), F.min("added_on").alias("added_on")
    )
    dates = coalesce("dates", array())
    missed_dates = F.filter(
        array_except("calendar", dates),
        lambda date: coalesce(date >= col("added_on"), lit(True)),
    )
    return (
        watched.join(symbol_stats, "symbol", "full")
        .withColumn("calendar", trading_dates)
        .select(
            "symbol",
            col("listed").isNotNull().alias("watched"),
            coalesce("ticks", lit(0)).alias("tick_count"),
            array_size(dates).cast("long").alias("days_seen"),
            when(col("listed"), array_size(missed_dates))
            .cast("long")
            .alias("days_missed"),
            "last_timestamp",
        )
    )
