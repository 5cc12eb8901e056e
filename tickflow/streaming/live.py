"""Streaming tables that serve dashboards during market hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.signals import vwap_signal
from tickflow.operators.ticks import latest_prices
from tickflow.operators.vwap import (
    DAY_KEYS,
    daily_sums,
    last_vwap,
    vwap_metrics,
    vwap_merge_aggregates,
)
from tickflow.plans.lookups import lookup_table
from tickflow.schemas import BUS_POSITION
from tickflow.sources.loads import LoadTable
from tickflow.sources.totals import TotalsTable
from tickflow.sources.upserts import UpsertTable
from tickflow.streaming.runner import DEFAULT_TRIGGER, start

LATEST_KEYS = ("symbol",)


def stream_latest_prices(
    ticks: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the latest tick for each symbol. A late tick never overwrites a newer price."""
    table = UpsertTable(ticks.sparkSession, path, LATEST_KEYS)

    def write_batch(updates_df: DataFrame, tag: str) -> None:
        table.upsert(updates_df, tag=tag)

    state_options = {"keeps_state": True, "state_partitions": state_partitions}
    return start(
        latest_prices(ticks),
        write_batch,
        table,
        checkpoint,
        trigger,
        "update",
        **state_options
    )


def _get_vwap_totals_table(spark: SparkSession, path: str) -> TotalsTable:
    return TotalsTable(spark, path, DAY_KEYS, vwap_merge_aggregates())


def stream_daily_vwap(
    ticks: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Incrementally update daily VWAP totals for `read_live_vwap`. Late ticks are always included.

    Each micro-batch merges its partial sums into only the days for which it has ticks.
    """
    table = _get_vwap_totals_table(ticks.sparkSession, path)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        table.add(daily_sums(batch_df), tag)

    return start(ticks, write_batch, table, checkpoint, trigger)


def read_live_vwap(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by `stream_daily_vwap`, with the batch VWAP table's columns."""
    return (
        _get_vwap_totals_table(spark, path)
        .totals()
        .select(*DAY_KEYS, *vwap_metrics("day_"))
    )


def stream_vwap_signals(
    ticks: DataFrame,
    vwap: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Compute a signal for each tick from its symbol's latest VWAP in the batch table `vwap`.

    That table is read once at startup; restart the stream after the daily run to pick up the
    new values.
    """
    table = LoadTable(ticks.sparkSession, path)
    vwap_lookup = lookup_table(last_vwap(vwap), "last-vwap")
    tick_cols = [*BUS_POSITION.names, "symbol", "timestamp", "price"]

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        signals_df = batch_df.join(vwap_lookup, "symbol", "left").select(
            *tick_cols,
            "vwap_date",
            "vwap",
            vwap_signal("price", "vwap").alias("signal")
        )
        table.append(signals_df, tag=tag)

    prices_df = ticks.select(*tick_cols).withColumn(
        "price", col("price").cast("double")
    )
    return start(prices_df, write_batch, table, checkpoint, trigger)
