"""Queries that check read consistency across tables and table versions."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickflow import schemas
from tickflow.jobs import daily, rebuild
from tickflow.operators.corrections import TICK_KEY, condemned, backfill_outages
from tickflow.operators.text_ticks import parse_text_ticks, converted
from tickflow.operators.vwap import DAY_KEYS
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.queries.streams import INGEST_STOP
from tickflow.sources.editions import Editions
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import append_ticks, import_rows
from tickflow.sources.streamed_versions import StreamedVersions
from tickflow.sources.tables import read_table
from tickflow.sources.versions import retract
from tickflow.streaming.compaction import compact_streaming_table
from tickflow.streaming.ingest import ingest_partitioned
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER


def _build_stale_tables(
    spark: SparkSession, data_dir: str, built_at: dt.datetime
) -> tuple[LoadTable, str]:
    """Return a full copy of the raw table and the directory of derived tables as of `built_at`."""
    raw_df = inputs.raw(spark, data_dir)
    work_dir = scratch_path(spark, "outdated")
    was_loaded = col("loaded_at") <= built_at
    raw_table = import_rows(raw_df.filter(was_loaded), f"{work_dir}/raw")
    daily.rebuild_derived_tables(spark, raw_table.folder.path, f"{work_dir}/out")
    append_ticks(raw_table, raw_df.filter(~was_loaded))
    return raw_table, f"{work_dir}/out"


def derived_table_drift(
    spark: SparkSession, data_dir: str, built_at: dt.datetime = inputs.CUTOFF
) -> DataFrame:
    """Return days where tables built at `built_at` are stale after later loads and a retraction."""
    raw_table, output_dir = _build_stale_tables(spark, data_dir, built_at)
    retract(
        raw_table,
        lookup_table(condemned(inputs.reviews(spark, data_dir)), "condemned"),
        TICK_KEY,
    )
    return daily.detect_derived_drift(spark, raw_table.folder.path, output_dir)


def consistent_reads(
    spark: SparkSession, data_dir: str, built_at: dt.datetime = inputs.CUTOFF
) -> DataFrame:
    """Count ticks per symbol in the three derived tables, for two readers after three stages.

    A run is "stopped" after its first table, is "retried", and then that table is "restored".
    The "newest" `reader` uses each table's latest snapshot; "together" reads a consistent set.
    """
    raw_table, output_dir = _build_stale_tables(spark, data_dir, built_at)
    paths = daily.derived_paths(output_dir)
    count_cols = ("vwap_ticks", "moving_avg_rows", "spike_rows")
    stages = {
        "stopped": lambda: rebuild.rebuild_vwap(spark, raw_table.folder.path, paths[0]),
        "retried": lambda: daily.rebuild_derived_tables(
            spark, raw_table.folder.path, output_dir
        ),
        "restored": lambda: Editions(spark, paths[0]).restore(0),
    }
    read_results = []
    for stage, job in stages.items():
        job()
        latest_tables = [read_table(spark, path) for path in paths]
        for reader, tables in (
            ("newest", latest_tables),
            ("together", daily.read_derived_tables(spark, output_dir)),
        ):
            for name, table in zip(count_cols, tables, strict=True):
                tick_count = col("trade_count") if "vwap" in table.columns else lit(1)
                read_results.append(
                    table.select(*map(lit, (stage, reader, name)), "symbol", tick_count)
                )
    combined_df = reduce(DataFrame.union, read_results).toDF(
        "stage", "reader", "name", "symbol", "ticks"
    )
    totals = (
        F.sum(col("ticks") * (col("name") == n).cast("int")).alias(n)
        for n in count_cols
    )
    return combined_df.groupBy("stage", "reader", "symbol").agg(*totals)


def streamed_table_versions(
    spark: SparkSession, data_dir: str, stopped_at: dt.datetime = INGEST_STOP
) -> DataFrame:
    """Run a date-partitioned streaming table through four stages, then time travel to each.

    Messages before `stopped_at` are "ingested". Ticks whose symbol and timestamp already exist in
    the raw table are "retracted", and the table is compacted. Ingestion is "resumed" for the
    remaining messages, and outages are "repaired". Returns totals per stage, date and symbol.
    """
    work_dir = scratch_path(spark, "streamed")
    inbox = LoadTable(spark, f"{work_dir}/inbox")
    path = f"{work_dir}/table"
    messages = inputs.messages(spark, data_dir)
    is_before_stop = col("enqueued_at") < stopped_at

    def ingest_batch(batch_df: DataFrame) -> StreamedVersions:
        inbox.append(batch_df)
        stream_df = inbox.follow(schemas.MESSAGE)
        ingest_partitioned(
            stream_df, path, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        return StreamedVersions(spark, path)

    table = ingest_batch(messages.filter(is_before_stop))
    existing_keys = lookup_table(
        inputs.raw(spark, data_dir).select(*TICK_KEY).distinct(), "known-ticks"
    )
    retracted = table.retract(existing_keys, TICK_KEY)
    versions = {"ingested": table.newest, "retracted": table.newest + bool(retracted)}
    compact_streaming_table(spark, path)

    table = ingest_batch(messages.filter(~is_before_stop))
    export_df = converted(parse_text_ticks(inputs.text_ticks(spark, data_dir)))
    backfilled = table.insert(
        backfill_outages(table.read(), inputs.venue_ticks(spark, data_dir), export_df)
    )
    versions |= {"resumed": table.newest, "repaired": table.newest + bool(backfilled)}

    table = StreamedVersions(spark, path)
    empty_df = table.read().limit(0)
    snapshots = (
        (table.read(version) if version >= 0 else empty_df).withColumn(
            "stage", lit(stage)
        )
        for stage, version in versions.items()
    )
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy("stage", *DAY_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.sum("price").cast("double").alias("price_sum"),
            F.sum("volume").alias("total_volume"),
        )
    )
