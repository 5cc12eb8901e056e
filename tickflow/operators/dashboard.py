"""Views for the market dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lead,
    row_number,
    struct,
    when,
)

from tickflow.functions.signals import parse_change_percent
from tickflow.functions.utc import utc_date
from tickflow.operators.averages import (
    FAST_WINDOW,
    SLOW_WINDOW,
    trailing_means,
    with_averages,
)
from tickflow.operators.spikes import ROLLING_TICKS, is_spike, with_spike_labels
from tickflow.operators.ticks import (
    filter_by_dates,
    build_tick_series,
    filter_timestamped,
)
from tickflow.operators.vwap import DAY_KEYS, daily_vwap
from tickflow.plans.scratch import materialize


def rolling_metrics(ticks: DataFrame) -> DataFrame:
    """Return each tick with its moving averages and spike label, using one shuffle and one sort.

    `is_latest` marks each symbol's last tick.
    """
    series = build_tick_series(
        ticks, behind=max(SLOW_WINDOW, ROLLING_TICKS) - 1, ahead=1
    )
    is_latest = lead("units").over(series.window).isNull()
    means = trailing_means(
        series, (FAST_WINDOW, SLOW_WINDOW, ROLLING_TICKS), is_latest=is_latest
    )
    return series.owned(with_spike_labels(with_averages(means)))


def market_snapshot(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest price and averages, that day's VWAP and all-time spike count."""
    ma_columns = (f"ma_{FAST_WINDOW}", f"ma_{SLOW_WINDOW}")
    latest = (
        rolling_metrics(ticks)
        .groupBy("symbol")
        .agg(
            *(
                F.max(when(col("is_latest"), col(name))).alias(name)
                for name in ("price", "timestamp", *ma_columns)
            ),
            count_if(is_spike()).alias("spike_count"),
        )
        .withColumn("date", utc_date("timestamp"))
    )
    latest = materialize(latest, "latest")
    dates = latest.agg(collect_set("date")).first()[0]
    return latest.join(
        daily_vwap(filter_by_dates(ticks, dates)), list(DAY_KEYS), "left"
    ).select("symbol", "price", "timestamp", "vwap", *ma_columns, "spike_count")


def daily_top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` gainers and losers by the feed's last quoted percent change."""
    change = col("change_pct")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    quote = when(change.isNotNull(), struct("timestamp", "change_pct", "price"))
    return (
        filter_timestamped(ticks)
        .withColumn("change_pct", parse_change_percent("change_percent"))
        .groupBy(utc_date("timestamp").alias("date"), "symbol")
        .agg(F.max(quote).alias("close"))
        .select(*DAY_KEYS, "close.*")
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "date",
            "side",
            "position",
            "symbol",
            col("price").cast("double"),
            "change_pct",
        )
    )
