"""Retention and correction queries, each run on a scratch copy of the raw table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, when

from tickflow import schemas
from tickflow.functions.utc import utc_date
from tickflow.jobs import corrections, daily, maintenance, rebuild
from tickflow.operators.corrections import TEXT, VENUE, window_start
from tickflow.operators.spikes import is_spike
from tickflow.operators.vwap import DAY_KEYS
from tickflow.plans.lookups import join_null_safe
from tickflow.plans.scratch import materialize, scratch_path
from tickflow.queries import inputs
from tickflow.sources.folders import RETENTION
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import import_raw
from tickflow.sources.tables import read_table


def expire_replaced_files(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = dt.datetime(2025, 3, 29, 6, tzinfo=dt.UTC),
    retention: dt.timedelta = RETENTION,
) -> DataFrame:
    """Replay daily compactions up to `now`, apply retention, and report each load date's files."""
    table = LoadTable(spark, scratch_path(spark, "retention"))
    maintenance.replay_maintenance(inputs.raw(spark, data_dir), table, now, retention)
    return maintenance.retention_report(table)


def repair_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill outages from fallback sources; report counts by source and VWAP per repaired day."""
    work_dir = scratch_path(spark, "repair")
    raw_table = import_raw(spark, inputs.raw_path(data_dir), f"{work_dir}/raw")
    vwap_path = f"{work_dir}/{daily.VWAP_TABLE}"

    def read_vwap(alias: str) -> DataFrame:
        return read_table(spark, vwap_path, schemas.VWAP).select(
            *DAY_KEYS, col("vwap").alias(alias)
        )

    rebuild.rebuild_vwap(spark, raw_table.folder.path, vwap_path)
    before_df = read_vwap("vwap_before")
    fallback_dfs = inputs.venue_ticks(spark, data_dir), inputs.text_ticks(
        spark, data_dir
    )
    corrections.repair_outages(raw_table, *fallback_dfs, vwap_path)
    after_df = read_vwap("vwap_after")

    source = col("source")
    grouped_days = corrections.read_repaired_days(raw_table).groupBy(*DAY_KEYS)
    counts_df = grouped_days.agg(
        count_if(source.isNull()).alias("stored_count"),
        *(count_if(source == name).alias(f"{name}_count") for name in (VENUE, TEXT)),
        count_distinct(when(source.isNotNull(), window_start())).alias(
            "windows_filled"
        ),
    )
    return counts_df.join(before_df, list(DAY_KEYS), "left").join(
        after_df, list(DAY_KEYS)
    )


def _read_daily_summary(spark: SparkSession, out_dir: str, suffix: str) -> DataFrame:
    """Return the row count, VWAP and spike count per date and symbol from the derived tables."""
    vwap_df = read_table(spark, f"{out_dir}/{daily.VWAP_TABLE}", schemas.VWAP)
    spikes_df = read_table(
        spark, f"{out_dir}/{daily.SPIKES_TABLE}", schemas.PRICE_SPIKES
    )
    spike_counts_df = spikes_df.groupBy(
        utc_date("timestamp").alias("date"), "symbol"
    ).agg(count_if(is_spike()).alias(f"spikes_{suffix}"))
    renames = {"trade_count": f"rows_{suffix}", "vwap": f"vwap_{suffix}"}
    metrics_df = vwap_df.select(*DAY_KEYS, *renames).withColumnsRenamed(renames)
    return join_null_safe(metrics_df, spike_counts_df, DAY_KEYS, "inner")


def retract_bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract ticks reviewed as bad; report the effect on daily row counts, VWAP and spikes."""
    work_dir = scratch_path(spark, "retraction")
    raw_table = import_raw(spark, inputs.raw_path(data_dir), f"{work_dir}/raw")
    out_dir = f"{work_dir}/out"
    daily.rebuild_derived_tables(spark, raw_table.folder.path, out_dir)
    before_df = materialize(_read_daily_summary(spark, out_dir, "before"), "before")
    corrections.retract_bad_prints(
        raw_table, inputs.reviews(spark, data_dir), f"{work_dir}/audit", out_dir
    )
    comparison_df = join_null_safe(
        before_df, _read_daily_summary(spark, out_dir, "after"), DAY_KEYS, "left"
    )
    return comparison_df.fillna(0, ["rows_after", "spikes_after"]).select(
        *DAY_KEYS,
        (col("rows_before") - col("rows_after")).alias("retracted"),
        col("rows_after").alias("kept"),
        "vwap_before",
        "vwap_after",
        "spikes_before",
        "spikes_after",
    )
