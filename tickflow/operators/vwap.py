"""Volume-weighted average prices (VWAP) and the reports built on them.

Volumes are used as stored, including zero and negative values, although the feed reports cumulative
volume. `traded_volume_vwap` instead weights by the shares traded between polls.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lag, lit, max_by, when

from tickflow.functions.exact import percent, ratio, to_cents
from tickflow.functions.signals import vwap_signal
from tickflow.functions.utc import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    period_start,
    add_micros,
    utc_date,
)
from tickflow.operators.ticks import filter_timestamped, filter_valid_ticks
from tickflow.plans.lookups import lookup_table
from tickflow.plans.series import FrameExtent, Series, max_aggregate, total

DAY_KEYS = ("date", "symbol")
# Daily metrics are published by the 06:00 UTC run on the following day.
PUBLICATION_DELAY = MICROS_PER_DAY + 6 * MICROS_PER_HOUR


def _notional() -> Column:
    return col("price") * col("volume")


def _vwap(notional: Column, volume: Column) -> Column:
    return ratio(notional, volume, places=2)


def vwap_aggregates() -> list[Column]:
    """Return the VWAP aggregate expressions. They are exact, so partial results can be merged."""
    return [
        F.sum(_notional()).alias("notional"),
        F.sum("volume").alias("total_volume"),
        count("*").alias("trade_count"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ]


def vwap_merge_aggregates() -> list[Column]:
    """Return the expressions that merge partial `vwap_aggregates` results."""
    return [
        *(
            F.sum(name).alias(name)
            for name in ("notional", "total_volume", "trade_count")
        ),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]


def vwap_metrics(range_prefix: str = "") -> list[Column | str]:
    """Derive the published metrics from `vwap_aggregates`. VWAP is null if total volume is 0."""
    return [
        _vwap(col("notional"), col("total_volume")).alias("vwap"),
        "total_volume",
        "trade_count",
        *(
            F.round(name, 2).cast("double").alias(range_prefix + name)
            for name in ("low", "high")
        ),
    ]


def daily_sums(ticks: DataFrame) -> DataFrame:
    """Compute `vwap_aggregates` per UTC event date and symbol. Supports streaming DataFrames."""
    return ticks.groupBy(utc_date("timestamp").alias("date"), "symbol").agg(
        *vwap_aggregates()
    )


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's daily VWAP, volume, tick count, low and high.

    Ticks without a timestamp are grouped under a null date, so counts reconcile with the input.
    """
    return daily_sums(ticks).select(*DAY_KEYS, *vwap_metrics("day_"))


def price_vs_vwap(ticks: DataFrame, vwap: DataFrame) -> DataFrame:
    """Label each tick against its full-day VWAP. The label has look-ahead bias."""
    vwap_lookup = lookup_table(vwap.select(*DAY_KEYS, "vwap"), "vwap")
    dated_ticks = ticks.select(
        "symbol",
        "timestamp",
        utc_date("timestamp").alias("date"),
        col("price").cast("double"),
    )
    return dated_ticks.join(vwap_lookup, list(DAY_KEYS), "left").select(
        *dated_ticks.columns, "vwap", vwap_signal("price", "vwap").alias("signal")
    )


def _build_daily_series(ticks: DataFrame, order_by: list[str]) -> Series:
    valid_ticks = filter_valid_ticks(ticks).select(
        "symbol", utc_date("timestamp").alias("date"), "timestamp", "price", "volume"
    )
    return Series.of(valid_ticks, ["symbol", "date"], order_by)


def running_vwap(ticks: DataFrame) -> DataFrame:
    """Label each tick against the cumulative intraday VWAP, without look-ahead bias."""
    running_totals = _build_daily_series(ticks, ["timestamp"]).running(
        FrameExtent.TIES, notional=total(_notional()), shares=total("volume")
    )
    return running_totals.select(
        "symbol",
        "timestamp",
        col("price").cast("double"),
        _vwap(col("notional"), col("shares")).alias("running_vwap"),
    ).withColumn("signal", vwap_signal("price", "running_vwap"))


def traded_volume_vwap(ticks: DataFrame) -> DataFrame:
    """Compute daily VWAP weighted by each tick's increase in the day's cumulative volume."""
    series = _build_daily_series(ticks, ["timestamp", "price", "volume"])
    prev_max_volume = greatest("earlier_peak", lit(0))
    volume_delta = when(
        col("volume") > prev_max_volume, col("volume") - prev_max_volume
    )
    return (
        series.running(FrameExtent.PRECEDING, earlier_peak=max_aggregate("volume"))
        .select(*DAY_KEYS, "price", volume_delta.alias("volume"))
        .groupBy(*DAY_KEYS)
        .agg(
            _vwap(F.sum(_notional()), F.sum("volume")).alias("traded_vwap"),
            coalesce(F.sum("volume"), lit(0)).alias("traded_volume"),
            count("volume").alias("active_ticks"),
        )
    )


def _change_pct(earlier: str, later: str) -> Column:
    return percent(to_cents(later) - to_cents(earlier), to_cents(earlier), 1).alias(
        "change_pct"
    )


def vwap_change(vwap: DataFrame) -> DataFrame:
    """Compute the percent change in daily VWAP from the symbol's previous date with ticks."""
    # Each window partition has one row per day, so its size does not depend on the tick count.
    date_window = Window.partitionBy("symbol").orderBy("date")
    return (
        vwap.filter(col("date").isNotNull())
        .select(
            "symbol",
            "date",
            "vwap",
            lag("date").over(date_window).alias("prev_date"),
            lag("vwap").over(date_window).alias("prev_vwap"),
        )
        .select("*", _change_pct("prev_vwap", "vwap"))
    )


def compare_dates(
    vwap: DataFrame, first_date: dt.date, second_date: dt.date
) -> DataFrame:
    """Compare each symbol's VWAP on two dates, with the percent change from the earlier date."""
    first_date, second_date = sorted((first_date, second_date))

    def get_vwap_on(date: dt.date) -> Column:
        return F.max(when(col("date") == date, col("vwap")))

    return (
        vwap.filter(col("date").isin(first_date, second_date))
        .groupBy("symbol")
        .agg(
            get_vwap_on(first_date).alias("first_vwap"),
            get_vwap_on(second_date).alias("second_vwap"),
        )
        .select("*", _change_pct("first_vwap", "second_vwap"))
    )


def last_vwap(vwap: DataFrame) -> DataFrame:
    """Return each symbol's most recent non-null VWAP."""
    return (
        vwap.dropna(subset=["date", "vwap"])
        .groupBy("symbol")
        .agg(F.max("date").alias("vwap_date"), max_by("vwap", "date").alias("vwap"))
    )


def vwap_restatements(
    raw: DataFrame, publication_delay: int = PUBLICATION_DELAY
) -> DataFrame:
    """Find symbol-days with ticks loaded after publication, and flag whether the VWAP changed."""
    is_on_time = col("loaded_at") <= add_micros(
        period_start("timestamp", MICROS_PER_DAY), publication_delay
    )
    is_published = col("published")
    return (
        filter_timestamped(raw)
        .groupBy(
            utc_date("timestamp").alias("date"), "symbol", is_on_time.alias("published")
        )
        .agg(*vwap_aggregates())
        .groupBy(*DAY_KEYS)
        .agg(
            F.sum(when(is_published, col("trade_count")).otherwise(0)).alias(
                "published_count"
            ),
            F.sum(when(~is_published, col("trade_count"))).alias("late_count"),
            _vwap(
                F.sum(when(is_published, col("notional"))),
                F.sum(when(is_published, col("total_volume"))),
            ).alias("published_vwap"),
            _vwap(F.sum("notional"), F.sum("total_volume")).alias("final_vwap"),
        )
        .filter(col("late_count") > 0)
        .withColumn("changed", ~col("published_vwap").eqNullSafe(col("final_vwap")))
    )
