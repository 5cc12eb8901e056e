"""Queries that run each streaming job until all available input is processed."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.functions.exact import decimals_as_doubles
from tickflow.operators.audit import reconcile
from tickflow.operators.messages import parse_valid_ticks
from tickflow.operators.ticks import filter_timestamped
from tickflow.operators.vwap import daily_vwap
from tickflow.plans.scratch import scratch_path
from tickflow.queries import inputs
from tickflow.sources import bus, partitioned
from tickflow.sources.folders import Folder
from tickflow.sources.loads import LoadTable
from tickflow.sources.raw import stream_raw
from tickflow.sources.tables import read_table
from tickflow.sources.upserts import VERSION_COLUMN, UpsertTable
from tickflow.streaming import alerts, bars, ingest, live
from tickflow.streaming.late_ticks import LateTickLog
from tickflow.streaming.replay import replay
from tickflow.streaming.runner import AVAILABLE_NOW_TRIGGER

Job = Callable[..., StreamingQuery]
# Default time at which ingestion stops before restarting to process the backlog.
INGEST_STOP = dt.datetime(2025, 4, 2, 13, 35, tzinfo=dt.UTC)


def _run_to_completion(
    job: Job, stream_df: DataFrame, *extra_dfs: DataFrame, **options
) -> str:
    """Run a job over all available input, and return its output table path."""
    work_dir = scratch_path(stream_df.sparkSession, job.__name__)
    table_path = f"{work_dir}/table"
    job(
        stream_df,
        *extra_dfs,
        table_path,
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW_TRIGGER,
        **options,
    ).awaitTermination()
    return table_path


def _run_replay(job: Job, batches: Sequence[DataFrame], run_column: str) -> DataFrame:
    work_dir = scratch_path(batches[0].sparkSession, job.__name__)
    return replay(job, batches, work_dir, run_column)


def _split(df: DataFrame, condition: Column) -> list[DataFrame]:
    return [df.filter(condition), df.filter(~condition)]


def _read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_ticks(inputs.message_stream(spark, data_dir))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages, and return the raw table."""
    raw_table = LoadTable(
        spark, _run_to_completion(ingest.ingest, inputs.message_stream(spark, data_dir))
    )
    return decimals_as_doubles(
        raw_table.read(schemas.RAW).select(*schemas.TICK_COLUMNS, "date")
    )


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, stopped_at: dt.datetime = INGEST_STOP
) -> DataFrame:
    """Ingest until `stopped_at`, restart on the backlog, then restart again with no new input."""
    batches = _split(inputs.messages(spark, data_dir), col("enqueued_at") < stopped_at)
    raw_df = _run_replay(ingest.ingest, [*batches, None], "run")
    columns = (*schemas.BUS_POSITION.names, "run", *schemas.TICK_COLUMNS)
    return decimals_as_doubles(raw_df.select(*columns))


def stream_partitioned_ingest(
    spark: SparkSession,
    data_dir: str,
    stopped_at: dt.datetime = INGEST_STOP,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Ingest into date and symbol partitions across a restart; return per-partition statistics.

    By default a micro-batch is capped at a third of the bus archive, so a backlog takes several.
    """
    work_dir = scratch_path(spark, "ingest")
    total_bytes = Folder(spark, inputs.message_path(data_dir)).size()
    max_batch_bytes = bytes_per_batch or min(
        bus.MAX_BYTES_PER_BATCH, total_bytes // 3 + 1
    )
    source_table = LoadTable(spark, f"{work_dir}/inbox")
    table_path = f"{work_dir}/table"

    def run_ingest(messages_df: DataFrame) -> None:
        # Range-partition by enqueue time so that messages are read in arrival order, as on the bus.
        source_table.append(
            messages_df.repartitionByRange(
                total_bytes // max_batch_bytes + 1, "enqueued_at"
            )
        )
        stream_df = bus.stream_archive(
            spark, f"{source_table.folder.path}/load-*", bytes_per_batch=max_batch_bytes
        )
        query = ingest.ingest_partitioned(
            stream_df, table_path, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()

    archive_df = read_table(spark, inputs.message_path(data_dir), schemas.MESSAGE)
    initial_df, backlog_df = _split(archive_df, col("enqueued_at") < stopped_at)
    run_ingest(initial_df)
    last_batch_id = (
        partitioned.lookup_ticks(spark, table_path).agg(F.max("batch_id")).first()[0]
        or 0
    )
    run_ingest(backlog_df)
    return (
        partitioned.lookup_ticks(spark, table_path)
        .groupBy(*partitioned.PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_if(col("batch_id") > last_batch_id).alias("backlog_rows"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.sum("price").cast("double").alias("price_sum"),
            F.sum("volume").alias("total_volume"),
        )
    )


def stream_quarantine(
    spark: SparkSession, data_dir: str, stopped_at: dt.datetime = INGEST_STOP
) -> DataFrame:
    """Quarantine invalid messages into date and reason partitions across a restart."""
    work_dir = scratch_path(spark, "quarantine")
    source_table = LoadTable(spark, f"{work_dir}/inbox")
    table_path = f"{work_dir}/table"
    for batch_df in _split(
        inputs.messages(spark, data_dir), col("enqueued_at") < stopped_at
    ):
        source_table.append(batch_df)
        stream_df = source_table.follow(schemas.MESSAGE)
        query = ingest.quarantine_partitioned(
            stream_df, table_path, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()
    return read_table(spark, table_path, schemas.QUARANTINED)


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, and check that each message is in exactly one of the raw and quarantine tables."""
    quarantine_path = scratch_path(spark, "quarantine")
    raw_path = _run_to_completion(
        ingest.ingest,
        inputs.message_stream(spark, data_dir),
        quarantine_path=quarantine_path,
    )
    messages_df = read_table(spark, inputs.message_path(data_dir), schemas.BUS_POSITION)
    return reconcile(
        messages_df,
        *(
            LoadTable(spark, path).read(messages_df.schema)
            for path in (raw_path, quarantine_path)
        ),
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages, deduplicating ticks that were sent more than once."""
    raw_table = LoadTable(
        spark,
        _run_to_completion(
            ingest.ingest_distinct, inputs.message_stream(spark, data_dir)
        ),
    )
    return decimals_as_doubles(raw_table.read(schemas.TICK))


def stream_window_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into five-minute bars, and return those finalized by the watermark."""
    return LoadTable(
        spark, _run_to_completion(bars.stream_bars, _read_tick_stream(spark, data_dir))
    ).read(schemas.BARS)


def _build_replay_batches(
    spark: SparkSession, data_dir: str, stopped_at: dt.datetime
) -> list[DataFrame]:
    batches = _split(
        filter_timestamped(inputs.raw(spark, data_dir)), col("loaded_at") <= stopped_at
    )
    return [df.select("symbol", "price", "volume", "timestamp") for df in batches]


def stream_late_bars(
    spark: SparkSession, data_dir: str, stopped_at: dt.datetime = inputs.CUTOFF
) -> DataFrame:
    """Build bars from the stored loads across a restart, dropping late ticks for finalized bars."""
    return _run_replay(
        bars.stream_bars, _build_replay_batches(spark, data_dir, stopped_at), "delivery"
    )


def stream_late_ticks(
    spark: SparkSession, data_dir: str, stopped_at: dt.datetime = inputs.CUTOFF
) -> DataFrame:
    """Count the late ticks dropped by `stream_late_bars`, and the affected bars, per delivery."""
    late_log = LateTickLog(spark, scratch_path(spark, "late-ticks"))
    start_batch_ids = []

    def logged_bars(*args) -> StreamingQuery:
        start_batch_ids.append(late_log.read().count())
        with late_log:
            query = late_log.stream_bars(*args)
            query.awaitTermination()
        return query

    _run_replay(
        logged_bars, _build_replay_batches(spark, data_dir, stopped_at), "delivery"
    )
    delivery = (
        when(col("micro_batch") < start_batch_ids[-1], 1).otherwise(2).alias("delivery")
    )
    counts = (F.sum(name).alias(name) for name in ("ticks", "late_ticks", "late_bars"))
    return late_log.read().filter(col("ticks") > 0).groupBy(delivery).agg(*counts)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's latest tick from the stream, and return the live table."""
    path = _run_to_completion(
        live.stream_latest_prices, _read_tick_stream(spark, data_dir)
    )
    return decimals_as_doubles(
        UpsertTable(spark, path, live.LATEST_KEYS).read().drop(VERSION_COLUMN)
    )


def stream_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily VWAP from the stream, and return the live table."""
    return live.read_live_vwap(
        spark,
        _run_to_completion(live.stream_daily_vwap, _read_tick_stream(spark, data_dir)),
    )


def stream_prior_vwap_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed tick expensive, cheap or fair against its symbol's latest stored VWAP."""
    vwap_df = daily_vwap(inputs.raw(spark, data_dir))
    return LoadTable(
        spark,
        _run_to_completion(
            live.stream_vwap_signals, _read_tick_stream(spark, data_dir), vwap_df
        ),
    ).read()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored loads in arrival order, and return the spike alerts."""
    stream_df = stream_raw(spark, inputs.raw_path(data_dir))
    return LoadTable(
        spark, _run_to_completion(alerts.stream_spike_alerts, stream_df)
    ).read()


def stream_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored loads in arrival order, and return the BUY and SELL crossover signals."""
    stream_df = stream_raw(spark, inputs.raw_path(data_dir))
    return LoadTable(
        spark, _run_to_completion(alerts.stream_crossovers, stream_df)
    ).read()
