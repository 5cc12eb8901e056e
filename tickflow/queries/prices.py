"""VWAP, price bar and dashboard queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.functions.exact import decimals_as_doubles
from tickflow.jobs import incremental, rebuild
from tickflow.operators import bars, clipping, dashboard, risk, ticks, vwap
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.sources.loads import LoadTable
from tickflow.sources.tables import read_table


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of each symbol's daily VWAP, volume, tick count, low and high."""
    path = scratch_path(spark, "vwap")
    rebuild.rebuild_vwap(spark, inputs.raw_path(data_dir), path)
    return read_table(spark, path, schemas.VWAP)


def incremental_vwap_refresh(
    spark: SparkSession, data_dir: str, built_at: dt.datetime = inputs.CUTOFF
) -> DataFrame:
    """Build the VWAP table as of `built_at`, then upsert the days affected by later loads."""
    path = scratch_path(spark, "vwap")
    version = incremental.refresh_vwap(spark, inputs.raw_path(data_dir), path, built_at)
    incremental.refresh_vwap(spark, inputs.raw_path(data_dir), path)
    return incremental.read_vwap(spark, path, since=version)


def price_vs_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tick as expensive or cheap relative to its full-day VWAP."""
    raw_df = inputs.raw(spark, data_dir)
    return vwap.price_vs_vwap(raw_df, vwap.daily_vwap(raw_df))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tick as expensive or cheap relative to its cumulative intraday VWAP."""
    return vwap.running_vwap(inputs.raw(spark, data_dir))


def traded_volume_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily VWAP weighted by the volume traded between polls."""
    return vwap.traded_volume_vwap(inputs.raw(spark, data_dir))


def vwap_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change between consecutive daily VWAPs for each symbol."""
    return vwap.vwap_change(vwap.daily_vwap(inputs.raw(spark, data_dir)))


def vwap_date_comparison(
    spark: SparkSession,
    data_dir: str,
    first_date: dt.date = dt.date(2025, 3, 17),
    second_date: dt.date = dt.date(2025, 3, 20),
) -> DataFrame:
    """Compare each symbol's VWAP on two dates."""
    filtered_df = ticks.filter_by_dates(
        inputs.raw(spark, data_dir), [first_date, second_date]
    )
    return vwap.compare_dates(vwap.daily_vwap(filtered_df), first_date, second_date)


def vwap_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily VWAPs that received late ticks after the morning run published them."""
    return vwap.vwap_restatements(inputs.raw(spark, data_dir))


def window_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the aggregate table of five-minute bars."""
    path = scratch_path(spark, "bars")
    rebuild.rebuild_bars(spark, inputs.raw_path(data_dir), path)
    return LoadTable(spark, path).read(schemas.BARS)


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute, hourly and daily OHLC candles."""
    return bars.ohlc_candles(inputs.raw(spark, data_dir))


def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one price per symbol and minute, forward-filling missed polls."""
    return bars.minute_price_grid(inputs.raw(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each symbol."""
    return decimals_as_doubles(ticks.latest_prices(inputs.raw(spark, data_dir)))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price, VWAP and moving averages, and its spike count."""
    return dashboard.market_snapshot(inputs.raw(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each day."""
    return dashboard.daily_top_movers(inputs.raw(spark, data_dir))


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility and maximum drawdown."""
    return risk.daily_risk(inputs.raw(spark, data_dir))


def clipped_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily mean, low and high after removing outliers by sigma clipping."""
    return clipping.clipped_daily_price(inputs.raw(spark, data_dir))
