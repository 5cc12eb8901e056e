"""Golden and death crosses of the fast and slow moving averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, when

from tickflow.functions.exact import from_units, percent
from tickflow.operators.averages import (
    FAST_WINDOW,
    SLOW_WINDOW,
    trailing_means,
    with_averages,
)
from tickflow.operators.ticks import build_tick_series, filter_valid_ticks
from tickflow.plans.series import FrameExtent, Series, latest, total


def find_crossover_candidates(
    series: Series,
    *extra_columns: str,
    fast: int = FAST_WINDOW,
    slow: int = SLOW_WINDOW,
    known_side: str | None = None,
    store: bool = False,
) -> Series:
    """Filter a series to the ticks where the fast average may have crossed the slow average.

    `side` is 1 when the fast average is above the slow one and -1 when below. Ticks with equal
    averages are skipped; these occur at the start of every symbol's series and when the price is
    flat. A slice has no access to the preceding side, so its first candidate may be a false
    positive, which `filter_crossovers` removes. Non-null values in the `known_side` column
    override the computed side.
    """
    side = expr(f"int(signum(cents_{fast} - cents_{slow}))")
    means = trailing_means(series, (fast, slow), position=series.position)
    with_side = (
        series.owned(means)
        .withColumn("side", coalesce(known_side, side) if known_side else side)
        .filter(col("side") != 0)
    )
    candidates = with_side.withColumn("was", lag("side").over(series.window)).filter(
        ~col("side").eqNullSafe(col("was"))
    )
    columns = (
        "timestamp",
        "price",
        "units",
        f"ma_{fast}",
        f"ma_{slow}",
        "side",
        *extra_columns,
    )
    return series.narrowed(with_averages(candidates, fast, slow), *columns, store=store)


def filter_crossovers(candidates: Series) -> DataFrame:
    """Keep candidates whose side differs from the previous one, with unbounded lookback."""
    return (
        candidates.running(FrameExtent.PRECEDING, before=latest("side"))
        .filter(col("side") != col("before"))
        .withColumn("signal", expr("IF(side > 0, 'BUY', 'SELL')"))
    )


def ma_crossovers(
    ticks: DataFrame, fast: int = FAST_WINDOW, slow: int = SLOW_WINDOW
) -> DataFrame:
    """Emit BUY where the fast average crosses above the slow one, SELL where it crosses below."""
    candidates = find_crossover_candidates(
        build_tick_series(ticks, behind=slow - 1), fast=fast, slow=slow
    )
    return filter_crossovers(candidates).select(
        "symbol", "timestamp", "price", f"ma_{fast}", f"ma_{slow}", "signal"
    )


def crossover_returns(
    ticks: DataFrame, fast: int = FAST_WINDOW, slow: int = SLOW_WINDOW
) -> DataFrame:
    """Pair each BUY with the next SELL and compute the return, which is null for open trades."""
    candidates = find_crossover_candidates(
        build_tick_series(filter_valid_ticks(ticks), behind=slow - 1),
        fast=fast,
        slow=slow,
    )
    signals = candidates.narrowed(
        filter_crossovers(candidates), "timestamp", "units", "side"
    )
    is_buy = col("side") > 0

    def get_leg_value(leg_filter: Column, name: str) -> Column:
        return F.max(when(leg_filter, col(name)))

    # Signals alternate, so a running count of buys gives both legs of a trade the same number.
    return (
        signals.running(FrameExtent.CURRENT, trade_no=total(is_buy.cast("long")))
        .filter(col("trade_no") > 0)
        .groupBy("symbol", "trade_no")
        .agg(
            get_leg_value(is_buy, "timestamp").alias("buy_timestamp"),
            get_leg_value(is_buy, "units").alias("bought"),
            get_leg_value(~is_buy, "timestamp").alias("sell_timestamp"),
            get_leg_value(~is_buy, "units").alias("sold"),
        )
        .select(
            "symbol",
            "trade_no",
            "buy_timestamp",
            from_units("bought").alias("buy_price"),
            "sell_timestamp",
            from_units("sold").alias("sell_price"),
            percent(col("sold") - col("bought"), col("bought"), 4).alias("return_pct"),
        )
    )
