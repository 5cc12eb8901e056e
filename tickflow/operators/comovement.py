"""Co-movement between symbols, measured over five-minute windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnan,
    lag,
    least,
    lit,
    signum,
    sqrt,
    unix_micros,
    when,
)

from tickflow.functions.exact import int_div, to_units
from tickflow.operators.bars import BAR_LENGTH, BAR_MINUTES, candles
from tickflow.plans.components import connected_components
from tickflow.plans.pairs import compute_pairwise_sums
from tickflow.plans.scratch import materialize


def _bar_index() -> Column:
    return int_div(unix_micros("period_start"), BAR_LENGTH).alias("slot")


def window_returns(ticks: DataFrame, max_return_pct: int) -> DataFrame:
    """Compute close-to-close returns between consecutive windows, excluding spikes."""
    # With one row per bar, a symbol's partition size is bounded by time range, not tick count.
    symbol_window = Window.partitionBy("symbol").orderBy("slot")
    is_consecutive = lag("slot").over(symbol_window) == col("slot") - 1
    close = col("close")
    prev_close = col("before")
    return (
        candles(ticks, BAR_MINUTES)
        .select("symbol", _bar_index(), col("last.price").alias("close"))
        .withColumn("before", when(is_consecutive, lag("close").over(symbol_window)))
        .filter(F.abs(close - prev_close) * 100 <= prev_close * max_return_pct)
        .select(
            "symbol",
            "slot",
            (to_units(close - prev_close) / to_units(prev_close)).alias("value"),
        )
    )


def return_correlations(
    ticks: DataFrame, min_windows: int = 10, max_return_pct: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of returns for each symbol pair over their shared windows.

    The correlation is null if either symbol's returns are constant over those windows.
    """
    returns = materialize(window_returns(ticks, max_return_pct), "returns")
    sums = compute_pairwise_sums(returns, min_shared=min_windows)

    def centred_sum(products: str, left: str, right: str) -> Column:
        return col(products) - col(left) * col(right) / col("shared")

    denominator = sqrt(
        centred_sum("squares_a", "sum_a", "sum_a")
        * centred_sum("squares_b", "sum_b", "sum_b")
    )
    is_defined = (
        col("varies_a") & col("varies_b") & (denominator > 0) & ~isnan(denominator)
    )
    correlation = when(
        is_defined, F.round(centred_sum("products", "sum_a", "sum_b") / denominator, 6)
    )
    return sums.select(
        least("a", "b").alias("symbol_a"),
        greatest("a", "b").alias("symbol_b"),
        col("shared").alias("shared_windows"),
        correlation.alias("correlation"),
    )


def comoving_groups(
    ticks: DataFrame, min_windows: int = 20, min_agreement_pct: int = 75
) -> DataFrame:
    """Group symbols into connected components, linking those that rise and fall together.

    Each group is identified by its lowest symbol; an isolated symbol forms its own group.
    """
    direction = signum(col("last.price") - col("first.price")).alias("value")
    directions = materialize(
        candles(ticks, BAR_MINUTES).select("symbol", _bar_index(), direction),
        "directions",
    )
    # A product of directions is 1 where two symbols agree and -1 where they don't.
    agreement_count = (col("shared") + col("products")) / 2
    edges = materialize(
        compute_pairwise_sums(
            directions.filter(col("value") != 0), min_shared=min_windows, moments=False
        )
        .filter(agreement_count * 100 >= col("shared") * min_agreement_pct)
        .select("a", "b"),
        "links",
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("symbol"), lit(1).alias("links")
    )
    degrees = (
        directions.select("symbol", lit(0).alias("links"))
        .union(endpoints)
        .groupBy("symbol")
        .agg(F.sum("links").alias("links"))
    )
    roots = connected_components(edges, "a", "b").toDF("symbol", "root")
    sizes = roots.groupBy(col("root").alias("group_symbol")).agg(
        (count("*") + 1).alias("size")
    )
    return (
        degrees.join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("root", "symbol"))
        .join(sizes, "group_symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            coalesce("size", lit(1)).alias("group_size"),
            "links",
        )
    )
