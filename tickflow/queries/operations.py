"""Daily refresh and health reports for the feed and the raw table."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.functions.exact import exact_sum
from tickflow.jobs import daily, quality, rebuild
from tickflow.operators import activity, as_of, audit, feed, lateness
from tickflow.operators.spikes import detect_spikes, is_spike
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.sources.raw import import_raw
from tickflow.sources.tables import read_table


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    """Run the daily refresh on a copy of the raw table and return control totals per symbol."""
    work_dir = scratch_path(spark, "daily")
    raw_table = import_raw(spark, inputs.raw_path(data_dir), f"{work_dir}/stock_prices")
    daily.daily_refresh(
        spark, raw_table.folder.path, work_dir, run_date or daily.utc_today()
    )

    def agg_by_symbol(table: str, schema: StructType, *agg_exprs: Column) -> DataFrame:
        return (
            read_table(spark, f"{work_dir}/{table}", schema)
            .groupBy("symbol")
            .agg(*agg_exprs)
        )

    def count_rows(prefix: str) -> Column:
        return count("*").alias(f"{prefix}_rows")

    def sum_column(name: str) -> Column:
        return exact_sum(name).alias(f"{name}_sum")

    ma_aggs = [count_rows("moving_avg"), sum_column("ma_3"), sum_column("ma_7")]
    spike_aggs = [count_rows("spike"), count_if(is_spike()).alias("spikes")]
    return (
        agg_by_symbol(
            daily.VWAP_TABLE, schemas.VWAP, count_rows("vwap"), sum_column("vwap")
        )
        .join(
            agg_by_symbol(daily.AVERAGES_TABLE, schemas.MOVING_AVG, *ma_aggs),
            "symbol",
            "full",
        )
        .join(
            agg_by_symbol(daily.SPIKES_TABLE, schemas.PRICE_SPIKES, *spike_aggs),
            "symbol",
            "full",
        )
    )


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the VWAP and spike tables, and report whether they and the raw table have rows."""
    raw_path = inputs.raw_path(data_dir)
    work_dir = scratch_path(spark, "checks")
    vwap_path = f"{work_dir}/{daily.VWAP_TABLE}"
    spikes_path = f"{work_dir}/{daily.SPIKES_TABLE}"
    rebuild.rebuild_vwap(spark, raw_path, vwap_path)
    rebuild.rebuild_spikes(spark, raw_path, spikes_path)
    return quality.run_checks(spark, raw_path, vwap_path, spikes_path)


def run_summary(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    """Log and return the counts of events, days, symbols, windows, spikes and loads."""
    raw_df = inputs.raw(spark, data_dir)
    return daily.log_summary(
        raw_df, detect_spikes(raw_df), run_date or daily.utc_today()
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each data quality rule, per load date."""
    return audit.raw_quality_report(inputs.raw(spark, data_dir))


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of poll-to-commit latency."""
    return lateness.ingest_latency(inputs.raw(spark, data_dir))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late ticks that streaming bars would drop at different watermark delays."""
    return lateness.watermark_loss(inputs.raw(spark, data_dir))


def approx_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day, and estimate daily, weekly and overall distinct counts from them."""
    path = scratch_path(spark, "daily-sketches")
    rebuild.rebuild_sketches(spark, inputs.raw_path(data_dir), path)
    return activity.estimate_activity_counts(
        read_table(spark, path, schemas.DAILY_SKETCH)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two polling intervals in each symbol's feed."""
    return feed.feed_gaps(inputs.raw(spark, data_dir))


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive polls with an unchanged quote."""
    return feed.stale_quote_runs(inputs.raw(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watchlist with the symbols and dates in the raw table."""
    return feed.watchlist_coverage(
        inputs.watchlist(spark, data_dir), inputs.raw(spark, data_dir)
    )


def backfill_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each secondary feed tick with the stored price as of its timestamp."""
    return as_of.backfill_price_check(
        inputs.venue_ticks(spark, data_dir), inputs.raw(spark, data_dir)
    )
