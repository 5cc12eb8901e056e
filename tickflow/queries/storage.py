"""Queries that partition, append to and read the tick tables."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickflow.functions.exact import decimals_as_doubles
from tickflow.jobs import backfill, rebuild
from tickflow.operators import audit, ticks
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.schemas import TICK_COLUMNS
from tickflow.sources import partitioned
from tickflow.sources.loads import LoadTable
from tickflow.sources.streamed_versions import resolve_raw_versions

# One example of each kind of partition filter, keyed by lookup name.
LOOKUPS = {
    "date": {"date": dt.date(2025, 3, 19)},
    "symbol": {"symbol": "0482"},
    "both": {"date": dt.date(2025, 3, 20), "symbol": "ZUMAQ"},
}


def _create_partitioned_table(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "partitioned")
    rebuild.rebuild_partitioned(spark, inputs.raw_path(data_dir), path)
    return path


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the raw table by date and symbol, and return per-partition statistics."""
    return (
        partitioned.lookup_ticks(spark, _create_partitioned_table(spark, data_dir))
        .groupBy(*partitioned.PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.sum("volume").alias("total_volume"),
        )
    )


def lookup_ticks(
    spark: SparkSession, data_dir: str, lookups: dict = LOOKUPS
) -> DataFrame:
    """Partition the raw table by date and symbol, and union the results of the named lookups."""
    path = _create_partitioned_table(spark, data_dir)
    result_dfs = (
        partitioned.lookup_ticks(spark, path, **filters).select(
            lit(name).alias("lookup"), "date", *TICK_COLUMNS
        )
        for name, filters in lookups.items()
    )
    return decimals_as_doubles(reduce(DataFrame.unionByName, result_dfs))


def _create_tick_table(spark: SparkSession, data_dir: str) -> LoadTable:
    table = LoadTable(spark, scratch_path(spark, "ticks"))
    table.append(inputs.raw(spark, data_dir).select(*TICK_COLUMNS))
    return table


def append_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt schema-enforced appends of the text export, the venue feed and the cleaned feed."""
    venue_df = inputs.venue_ticks(spark, data_dir)
    cleaned_df = ticks.filter_valid_ticks(venue_df).select(*TICK_COLUMNS)
    batches = [inputs.text_ticks(spark, data_dir), venue_df, cleaned_df]
    return backfill.append_with_schema_enforcement(
        _create_tick_table(spark, data_dir), batches
    )


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the venue feed to a tick table with schema evolution, and return the full table."""
    table = _create_tick_table(spark, data_dir)
    table.append(
        ticks.filter_valid_ticks(inputs.venue_ticks(spark, data_dir)), evolve=True
    )
    return decimals_as_doubles(table.read().select(*TICK_COLUMNS, "venue", "book.*"))


def ticks_as_of(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return the raw table as of load `version` (default: the last one committed by the cutoff).

    The snapshot includes rows that were retracted later.
    """
    table = resolve_raw_versions(spark, inputs.raw_path(data_dir))
    if version is None:
        corrected_df = table.corrected_after(-1)
        history_df = (
            table.read() if corrected_df is None else table.read().union(corrected_df)
        )
        version = audit.version_at(history_df, inputs.CUTOFF)
    snapshot_df = audit.ticks_as_of(table.after_load(version), version)
    return decimals_as_doubles(snapshot_df.select(*TICK_COLUMNS, "batch_id"))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that each load added to the raw table."""
    return audit.ingest_audit(inputs.raw(spark, data_dir))


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table by symbol and timestamp."""
    return decimals_as_doubles(ticks.dedup_ticks(inputs.raw(spark, data_dir)))
