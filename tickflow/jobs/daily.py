"""The daily run, as one Spark application that any scheduler can start and retry."""

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickflow import schemas
from tickflow.jobs.maintenance import compact_tables, expire_editions
from tickflow.jobs.quality import require_agreement, require_quality
from tickflow.jobs.rebuild import rebuild_rolling_tables, rebuild_vwap
from tickflow.jobs.restate import restate_rolling_tables, restate_vwap
from tickflow.operators.activity import run_summary
from tickflow.operators.controls import find_drifted_days
from tickflow.sources.streamed_versions import RawSource, resolve_raw_versions
from tickflow.sources.tables import (
    read_table,
    read_consistent_snapshots,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

# Table names under the output directory.
VWAP_TABLE = "vwap"
AVERAGES_TABLE = "moving_avg"
SPIKES_TABLE = "price_spikes"
BARS_TABLE = "stock_prices_agg"
DERIVED_TABLES = {
    VWAP_TABLE: schemas.VWAP,
    AVERAGES_TABLE: schemas.MOVING_AVG,
    SPIKES_TABLE: schemas.PRICE_SPIKES,
}
# Restating a day also reads its adjacent days, so above this fraction a full rebuild is cheaper.
MAX_RESTATED_SHARE = 0.25


@dataclass(frozen=True)
class DailyRunResult:
    """Result of a daily run: rows written per table, the maintenance report and the summary row."""

    rows_written: dict[str, int]
    maintenance: DataFrame
    summary: DataFrame


def utc_today() -> dt.date:
    return dt.datetime.now(dt.UTC).date()


def log_summary(raw: DataFrame, spikes: DataFrame, run_date: dt.date) -> DataFrame:
    """Compute the summary row once, log it and return it."""
    summary = run_summary(raw, spikes)
    row = summary.first()
    log.info(
        "run of %s: %s",
        run_date,
        ", ".join(f"{k}={v}" for k, v in row.asDict().items()),
    )
    return create_small_dataframe(raw.sparkSession, [row], summary.schema)


def derived_paths(out_dir: str) -> list[str]:
    return [f"{out_dir}/{name}" for name in DERIVED_TABLES]


def read_derived_tables(spark: SparkSession, out_dir: str) -> list[DataFrame]:
    """Read the VWAP, moving-average and spike tables at the latest raw version common to all three.

    Raises UnknownEdition if there is no such version, e.g. for tables built from plain Parquet.
    """
    return read_consistent_snapshots(
        spark, dict(zip(derived_paths(out_dir), DERIVED_TABLES.values()))
    )


def detect_derived_drift(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Return `find_drifted_days` results by `table_name`; empty if all three tables are current."""
    ticks = resolve_raw_versions(spark, raw_path).read()

    def detect_table_drift(name: str) -> DataFrame:
        table = read_table(spark, f"{out_dir}/{name}", DERIVED_TABLES[name])
        return find_drifted_days(ticks, table).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(detect_table_drift, DERIVED_TABLES))


def rebuild_derived_tables(
    spark: SparkSession,
    raw: RawSource,
    out_dir: str,
    now: dt.datetime | None = None,
    audit: bool = False,
) -> dict[str, int]:
    """Rebuild the three tables concurrently from one raw version and return their row counts.

    With `audit`, each table is read back and reconciled against the raw ticks before publishing.
    """
    raw, (vwap_path, averages_path, spikes_path) = resolve_raw_versions(
        spark, raw
    ), derived_paths(out_dir)
    publish_options = {
        "now": now,
        "audit": partial(require_agreement, raw.read()) if audit else None,
    }
    with ThreadPoolExecutor(1) as pool:
        inherit_session = inheritable_thread_target(spark)
        vwap_future = pool.submit(
            inherit_session(rebuild_vwap), spark, raw, vwap_path, **publish_options
        )
        rolling_counts = rebuild_rolling_tables(
            spark, raw, averages_path, spikes_path, **publish_options
        )
        return dict(
            zip(DERIVED_TABLES, (vwap_future.result(), *rolling_counts), strict=True)
        )


def restate_derived_tables(
    spark: SparkSession, raw_path: str, out_dir: str, now: dt.datetime | None = None
) -> None:
    """Update the three tables to match a full rebuild, recomputing only changed days if there are few."""
    raw, (vwap_path, averages_path, spikes_path) = resolve_raw_versions(
        spark, raw_path
    ), derived_paths(out_dir)
    few_days_changed = restate_vwap(spark, raw, vwap_path, now) <= MAX_RESTATED_SHARE
    update_fn = restate_rolling_tables if few_days_changed else rebuild_rolling_tables
    update_fn(spark, raw, averages_path, spikes_path, now=now)


def daily_refresh(
    spark: SparkSession,
    raw_path: str,
    out_dir: str,
    run_date: dt.date,
    now: dt.datetime | None = None,
    always_compact: bool = False,
    audit: bool = False,
) -> DailyRunResult:
    """Rebuild the three derived tables, then compact, expire snapshots, check quality and summarise.

    Every step commits atomically, so an interrupted run is safe to retry. Raises QualityCheckFailed
    if the raw, VWAP or spike table is empty. Retention is relative to `now` (default: current time).
    New loads are compacted only if that reduces the file count or `always_compact` is set.
    The tables and the summary all use the raw version resolved at the start of the run.
    """
    raw = resolve_raw_versions(spark, raw_path)
    rows_written = rebuild_derived_tables(spark, raw, out_dir, now, audit)
    vwap_path, _, spikes_path = table_paths = derived_paths(out_dir)
    streaming_tables = {"raw": raw_path, BARS_TABLE: f"{out_dir}/{BARS_TABLE}"}
    maintenance_report = compact_tables(
        spark, streaming_tables, now=now, always=always_compact
    )
    expire_editions(spark, table_paths, now=now)
    require_quality(spark, raw_path, vwap_path, spikes_path)
    spikes = read_table(spark, spikes_path, schemas.PRICE_SPIKES)
    return DailyRunResult(
        rows_written, maintenance_report, log_summary(raw.read(), spikes, run_date)
    )
