"""Table lifecycle scenarios (rebuild, rewrite, refresh, correction), each run on a working copy."""

import datetime as dt
from collections.abc import Iterable
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, some, when

from tickflow import schemas
from tickflow.functions.exact import decimals_as_doubles, exact_sum
from tickflow.jobs import corrections, daily, rebuild, restate
from tickflow.operators.corrections import TICK_KEY, condemned
from tickflow.operators.restating import with_date
from tickflow.operators.spikes import is_spike
from tickflow.operators.vwap import DAY_KEYS
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize, scratch_path
from tickflow.queries import inputs
from tickflow.sources import partitioned
from tickflow.sources.editions import Editions
from tickflow.sources.loads import LoadTable, Segment
from tickflow.sources.raw import append_ticks, import_rows, read_raw
from tickflow.sources.tables import read_table
from tickflow.sources.versions import RawVersions, retract

# Derived table name -> (rebuild job, schema, column summed for control totals).
_REBUILD_SPECS = {
    daily.VWAP_TABLE: (rebuild.rebuild_vwap, schemas.VWAP, "vwap"),
    daily.AVERAGES_TABLE: (rebuild.rebuild_moving_averages, schemas.MOVING_AVG, "ma_7"),
    daily.SPIKES_TABLE: (rebuild.rebuild_spikes, schemas.PRICE_SPIKES, "rolling_avg"),
}


def _morning_run_time(day: int) -> dt.datetime:
    return dt.datetime(2025, 3, day, 6, tzinfo=dt.UTC)


def _is_loaded_by(cutoff: dt.datetime) -> Column:
    return col("loaded_at") <= cutoff


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _read_table_totals(spark: SparkSession, out_dir: str, stage: str) -> DataFrame:
    """Materialize the current per-symbol control totals of the three derived tables."""
    values_df = _union_by_name(
        read_table(spark, f"{out_dir}/{name}", schema).select(
            lit(name).alias("table_name"), "symbol", col(value_col).alias("value")
        )
        for name, (_, schema, value_col) in _REBUILD_SPECS.items()
    )
    totals_df = values_df.groupBy(
        lit(stage).alias("stage"), "table_name", "symbol"
    ).agg(count("*").alias("row_count"), exact_sum("value").alias("value_sum"))
    return materialize(totals_df, stage)


def _simulate_interruption(written: DataFrame) -> None:
    raise InterruptedError(f"stopped after writing {len(written.inputFiles())} files")


def atomic_rebuild(
    spark: SparkSession, data_dir: str, built_at: dt.datetime = inputs.CUTOFF
) -> DataFrame:
    """Return the control totals readers see after a build, an interrupted rebuild and a retry."""
    source_df = inputs.raw(spark, data_dir)
    work_dir = scratch_path(spark, "drill")
    raw_path = f"{work_dir}/raw"
    out_dir = f"{work_dir}/out"
    raw_table = import_rows(source_df.filter(_is_loaded_by(built_at)), raw_path)
    daily.rebuild_derived_tables(spark, raw_path, out_dir)
    stage_totals = [_read_table_totals(spark, out_dir, "built")]

    append_ticks(raw_table, source_df.filter(~_is_loaded_by(built_at)))
    for name, (job, *_) in _REBUILD_SPECS.items():
        with suppress(InterruptedError):
            job(spark, raw_path, f"{out_dir}/{name}", audit=_simulate_interruption)
    stage_totals.append(_read_table_totals(spark, out_dir, "failed"))

    daily.rebuild_derived_tables(spark, raw_path, out_dir)
    return _union_by_name(
        [*stage_totals, _read_table_totals(spark, out_dir, "retried")]
    )


def vwap_rollback(
    spark: SparkSession,
    data_dir: str,
    built_at: dt.datetime = _morning_run_time(24),
    restated_at: dt.datetime = _morning_run_time(26),
    restored_at: dt.datetime = _morning_run_time(27),
    caught_up_at: dt.datetime = _morning_run_time(30),
) -> DataFrame:
    """Build the VWAP table, restate it, roll back the restatement and catch up with all loads.

    After all writes finish, use time travel to read the table as of each `stage`.
    """
    source_df = inputs.raw(spark, data_dir)
    work_dir = scratch_path(spark, "rollback")
    raw_path = f"{work_dir}/raw"
    vwap_path = f"{work_dir}/{daily.VWAP_TABLE}"
    raw_table = import_rows(source_df.filter(_is_loaded_by(built_at)), raw_path)
    rebuild.rebuild_vwap(spark, raw_path, vwap_path, now=built_at)
    append_ticks(
        raw_table,
        source_df.filter(~_is_loaded_by(built_at) & _is_loaded_by(restated_at)),
    )
    restate.restate_vwap(spark, raw_path, vwap_path, restated_at)
    Editions(spark, vwap_path).restore(0, now=restored_at)
    append_ticks(raw_table, source_df.filter(~_is_loaded_by(restated_at)))
    restate.restate_vwap(spark, raw_path, vwap_path, caught_up_at)

    stages = "built", "restated", "restored", "caught_up"
    return _union_by_name(
        read_table(spark, vwap_path, schemas.VWAP, as_of).select(
            lit(stage).alias("stage"), "*"
        )
        for stage, as_of in zip(
            stages, (built_at, restated_at, restored_at, caught_up_at)
        )
    )


def _build_rewritten_table(
    spark: SparkSession,
    data_dir: str,
    written_at: dt.datetime,
    retracted_at: dt.datetime,
) -> RawVersions:
    """Build a versioned raw table through a write, append, retraction, append and compaction."""
    source_df = inputs.raw(spark, data_dir)
    path = scratch_path(spark, "versions")
    raw_table = import_rows(source_df.filter(_is_loaded_by(written_at)), path)
    in_first_append = ~_is_loaded_by(written_at) & _is_loaded_by(retracted_at)
    append_ticks(raw_table, source_df.filter(in_first_append), keep_empty=True)
    bad_tick_keys = lookup_table(
        condemned(inputs.reviews(spark, data_dir)), "condemned"
    )
    retract(raw_table, bad_tick_keys, TICK_KEY, always=True)
    append_ticks(
        raw_table, source_df.filter(~_is_loaded_by(retracted_at)), keep_empty=True
    )
    raw_table.pack(raw_table.live(), always=True)
    return RawVersions(spark, path)


def raw_change_feed(
    spark: SparkSession,
    data_dir: str,
    written_at: dt.datetime = _morning_run_time(11),
    retracted_at: dt.datetime = inputs.CUTOFF,
) -> DataFrame:
    """Return ticks inserted or retracted after the first version in `versions_across_rewrites`."""
    changes_df = _build_rewritten_table(
        spark, data_dir, written_at, retracted_at
    ).changes(after=0)
    return decimals_as_doubles(
        changes_df.select("version", "change", *schemas.TICK_COLUMNS)
    )


def versions_across_rewrites(
    spark: SparkSession,
    data_dir: str,
    written_at: dt.datetime = _morning_run_time(11),
    retracted_at: dt.datetime = inputs.CUTOFF,
) -> DataFrame:
    """Write, append, retract, append and compact a raw table, then return totals per version."""
    table = _build_rewritten_table(spark, data_dir, written_at, retracted_at)
    snapshots_df = _union_by_name(
        with_date(table.read(version)).withColumns(
            {"version": lit(version), "operation": lit(operation)}
        )
        for version, operation, *_ in table.history().collect()
    )
    return snapshots_df.groupBy("version", "operation", *DAY_KEYS).agg(
        count("*").alias("row_count"),
        F.sum("price").cast("double").alias("price_sum"),
        F.sum("volume").alias("total_volume"),
    )


def refresh_partitions(
    spark: SparkSession, data_dir: str, written_at: dt.datetime = _morning_run_time(27)
) -> DataFrame:
    """Partition the raw table as of `written_at`, apply later loads and summarize each partition."""
    source_df = inputs.raw(spark, data_dir)
    work_dir = scratch_path(spark, "refresh")
    raw_path = f"{work_dir}/raw"
    partitioned_path = f"{work_dir}/partitioned"
    raw_table = import_rows(source_df.filter(_is_loaded_by(written_at)), raw_path)
    rebuild.rebuild_partitioned(spark, raw_path, partitioned_path)
    is_new = col("batch_id") > raw_table.last_load()
    append_ticks(raw_table, source_df.filter(~_is_loaded_by(written_at)))
    restate.refresh_partitioned(spark, raw_path, partitioned_path)

    action = (
        when(every(is_new), "created").when(some(is_new), "replaced").otherwise("kept")
    )
    return (
        partitioned.lookup_ticks(spark, partitioned_path)
        .groupBy(*partitioned.PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_if(is_new).alias("new_rows"),
            F.sum("volume").alias("total_volume"),
            action.alias("action"),
        )
    )


def _read_stage_totals(
    spark: SparkSession,
    stage: int,
    work_dir: str,
    original_segments: list[Segment],
    include_spikes: bool,
) -> DataFrame:
    """Materialize current control totals of the `work_dir` tables for each raw table symbol."""
    raw_table, (vwap_path, _, spikes_path) = LoadTable(
        spark, f"{work_dir}/raw"
    ), daily.derived_paths(f"{work_dir}/out")
    original_df = raw_table.read_segments(
        [s for s in raw_table.segments() if s in original_segments], schemas.RAW
    )
    tables = {
        "raw": read_raw(spark, raw_table.folder.path).select("symbol"),
        "original": original_df.select("symbol"),
        "vwap": read_table(spark, vwap_path, schemas.VWAP).select(
            "symbol", "trade_count", "vwap"
        ),
        "spike": read_table(spark, spikes_path, schemas.PRICE_SPIKES)
        .filter(is_spike())
        .select("symbol"),
    }

    def count_rows(name: str) -> Column:
        return count_if(col("table") == name).alias(f"{name}_rows")

    totals_df = (
        _union_by_name(df.withColumn("table", lit(name)) for name, df in tables.items())
        .groupBy("symbol")
        .agg(
            count_rows("raw"),
            count_rows("vwap"),
            F.sum("trade_count").alias("vwap_ticks"),
            exact_sum("vwap").alias("vwap_sum"),
            when(lit(include_spikes), count_rows("spike")).alias("spikes"),
            count_rows("original"),
        )
        .filter(col("raw_rows") > 0)
    )
    return materialize(
        totals_df.select(lit(stage).alias("stage"), "*"), f"stage-{stage}"
    )


def correction_cycle(
    spark: SparkSession,
    data_dir: str,
    first_run_at: dt.datetime = _morning_run_time(20),
    second_run_at: dt.datetime = _morning_run_time(30),
) -> DataFrame:
    """Run a daily refresh, repair, retraction, append and second refresh on the same tables.

    Returns control totals per stage and symbol. The spike table is current only after the daily
    refreshes and the retraction. `original_rows` counts the rows in the files that the first
    refresh supersedes and the second deletes.
    """
    source_df = inputs.raw(spark, data_dir)
    work_dir = scratch_path(spark, "cycle")
    raw_path = f"{work_dir}/raw"
    out_dir = f"{work_dir}/out"
    vwap_path = f"{work_dir}/out/{daily.VWAP_TABLE}"
    original_segments = import_rows(
        source_df.filter(_is_loaded_by(first_run_at)), raw_path
    ).live()

    def run_refresh(now: dt.datetime) -> None:
        daily.daily_refresh(
            spark, raw_path, out_dir, now.date(), now, always_compact=True
        )

    def run_repair(now: dt.datetime) -> None:
        sources = inputs.venue_ticks(spark, data_dir), inputs.text_ticks(
            spark, data_dir
        )
        corrections.repair_outages(LoadTable(spark, raw_path), *sources, vwap_path, now)

    def run_retraction(now: dt.datetime) -> None:
        reviews_df = inputs.reviews(spark, data_dir)
        corrections.retract_bad_prints(
            LoadTable(spark, raw_path), reviews_df, f"{work_dir}/audit", out_dir, now
        )

    def append_new_loads(now: dt.datetime) -> None:
        append_ticks(
            LoadTable(spark, raw_path), source_df.filter(~_is_loaded_by(first_run_at))
        )
        restate.restate_vwap(spark, raw_path, vwap_path, now)

    schedule = [
        (job, first_run_at) for job in (run_refresh, run_repair, run_retraction)
    ]
    schedule += [(job, second_run_at) for job in (append_new_loads, run_refresh)]
    stage_totals = []
    for stage, (job, now) in enumerate(schedule, start=1):
        job(now)
        stage_totals.append(
            _read_stage_totals(
                spark,
                stage,
                work_dir,
                original_segments,
                job in (run_refresh, run_retraction),
            )
        )
    return _union_by_name(stage_totals)
