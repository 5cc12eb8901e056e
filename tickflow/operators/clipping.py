"""Daily price statistics with outliers removed by sigma clipping."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from tickflow.functions.exact import LONG_MAX, UNITS_PER_PRICE, WIDE_DECIMAL, from_units
from tickflow.operators.ticks import to_dated_price_units
from tickflow.operators.vwap import DAY_KEYS
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

# Maximum number of distinct prices per symbol and day to collect into a list in one task.
MAX_PRICES_IN_TASK = 200_000
_BOUNDS_SCHEMA = "low long, high long"
_CLIPPED_SCHEMA = "kept_count long, rounds int, mean double, low long, high long"


def _make_clipping_functions(sigmas: int) -> tuple[Callable, Callable]:
    """Build the bounds and clipping Arrow UDFs. Exact comparisons exceed decimal precision."""

    def compute_bounds(
        count: np.ndarray, total: np.ndarray, sum_squares: np.ndarray
    ) -> list[np.ndarray]:
        """Return the min and max integer price within `sigmas` standard deviations of the mean."""
        margin = np.frompyfunc(math.isqrt, 1, 1)(
            sigmas**2 * (count * sum_squares - total**2)
        )
        bounds = -((margin - total) // count), (total + margin) // count
        return [bound.clip(-LONG_MAX, LONG_MAX).astype(np.int64) for bound in bounds]

    def compute_arrow_bounds(
        count: pa.Array, total: pa.Array, sum_squares: pa.Array
    ) -> pa.Array:
        sums = (
            np.array([*map(int, s.to_pylist())], object)
            for s in (count, total, sum_squares)
        )
        return pa.StructArray.from_arrays(compute_bounds(*sums), ["low", "high"])

    def clip_days(days: pa.Array) -> pa.Array:
        """Clip all days at once, tracking each day's inliers as a range of its sorted prices."""
        prices, weights = (column.to_numpy() for column in days.flatten().flatten())
        lengths = days.value_lengths().to_numpy()
        terms = (
            weights.astype(object) * prices.astype(object) ** power
            for power in range(3)
        )
        prefix_sums = [np.append(0, term).cumsum() for term in terms]
        # Offset the price ranks by day so that one binary search covers all days.
        unique_prices, ranks = np.unique(prices, return_inverse=True)
        rank_offsets = np.arange(len(days)) * len(unique_prices)
        ranks += rank_offsets.repeat(lengths)

        end = lengths.cumsum()
        start, passes, active = (
            end - lengths,
            np.zeros(len(days), np.int32),
            np.arange(len(days)),
        )
        while len(active):
            low, high = compute_bounds(
                *(sums[end[active]] - sums[start[active]] for sums in prefix_sums)
            )
            new_start = ranks.searchsorted(
                rank_offsets[active] + unique_prices.searchsorted(low)
            )
            new_end = ranks.searchsorted(
                rank_offsets[active] + unique_prices.searchsorted(high, "right")
            )
            has_outliers = (new_start > start[active]) | (new_end < end[active])
            start[active] = np.maximum(start[active], new_start)
            end[active] = np.minimum(end[active], new_end)
            active = active[has_outliers]
            passes[active] += 1
        count, total = (sums[end] - sums[start] for sums in prefix_sums[:2])
        mean = total.astype(float) / count.astype(float)
        columns = count.astype(np.int64), passes, mean, prices[start], prices[end - 1]
        return pa.StructArray.from_arrays(
            columns, ["kept_count", "rounds", "mean", "low", "high"]
        )

    def clip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for days in batches:
            chunk_ids = days.value_lengths().to_numpy().cumsum() // MAX_PRICES_IN_TASK
            _, starts, sizes = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            yield from (clip_days(days.slice(*chunk)) for chunk in zip(starts, sizes))

    return arrow_udf(compute_arrow_bounds, _BOUNDS_SCHEMA), arrow_udf(
        clip_batches, _CLIPPED_SCHEMA
    )


def _clip_in_tasks(price_levels: DataFrame, clip_udf: Callable) -> DataFrame:
    sorted_levels = sort_array(collect_list(struct("units", "weight")))
    return (
        price_levels.groupBy(*DAY_KEYS)
        .agg(F.sum("weight").alias("tick_count"), sorted_levels.alias("levels"))
        .select(*DAY_KEYS, "tick_count", clip_udf("levels").alias("day"))
        .select(*DAY_KEYS, "tick_count", "day.*")
    )


def _clip_in_passes(
    price_levels: DataFrame, days: DataFrame, bounds_udf: Callable
) -> DataFrame:
    """Clip with one Spark aggregation per pass, for days with too many prices for one task."""
    price = col("units").cast(WIDE_DECIMAL)
    weight = col("weight")
    converged = (col("low") >= col("next.low")) & (col("high") <= col("next.high"))
    state = days.select(*DAY_KEYS, "tick_count", lit(0).alias("rounds"), "low", "high")
    while True:
        inlier_stats = lookup_table(
            price_levels.join(state, list(DAY_KEYS))
            .filter(col("units").between(col("low"), col("high")))
            .groupBy(*DAY_KEYS, "tick_count", "rounds")
            .agg(
                F.sum(weight).alias("kept_count"),
                F.sum(price * weight).alias("total"),
                F.sum(price * price * weight).alias("squares"),
                F.min("units").alias("low"),
                F.max("units").alias("high"),
            )
            .withColumn("next", bounds_udf("kept_count", "total", "squares")),
            "clipping",
        )
        if inlier_stats.filter(~converged).isEmpty():
            mean = (col("total").cast("double") / col("kept_count")).alias("mean")
            return inlier_stats.select(
                *DAY_KEYS, "tick_count", "kept_count", "rounds", mean, "low", "high"
            )
        state = inlier_stats.select(
            *DAY_KEYS,
            "tick_count",
            (col("rounds") + (~converged).cast("int")).alias("rounds"),
            greatest("low", "next.low").alias("low"),
            least("high", "next.high").alias("high"),
        )


def clipped_daily_price(
    ticks: DataFrame, sigmas: int = 3, max_prices_in_task: int = MAX_PRICES_IN_TASK
) -> DataFrame:
    """Compute each symbol's daily mean, low and high, excluding outliers.

    Ticks more than `sigmas` standard deviations from the mean are removed iteratively until
    convergence; `rounds` counts the passes that removed any. Ticks are read once and aggregated to
    counts per distinct price, whose cardinality stays low however often a symbol is polled.
    Clipping on these counts is exact.
    """
    bounds_udf, clip_udf = _make_clipping_functions(sigmas)
    price_counts = (
        to_dated_price_units(ticks)
        .groupBy(*DAY_KEYS, "units")
        .agg(F.count("*").alias("weight"))
    )
    price_levels = materialize(price_counts, "price-levels")
    oversized_days = (
        price_levels.groupBy(*DAY_KEYS)
        .agg(
            F.count("*").alias("prices"),
            F.sum("weight").alias("tick_count"),
            F.min("units").alias("low"),
            F.max("units").alias("high"),
        )
        .filter(col("prices") > max_prices_in_task)
    )
    if oversized_days.isEmpty():
        daily_stats = _clip_in_tasks(price_levels, clip_udf)
    else:
        oversized_days = lookup_table(oversized_days, "crowded-days")
        daily_stats = _clip_in_tasks(
            price_levels.join(oversized_days, list(DAY_KEYS), "left_anti"), clip_udf
        )
        daily_stats = daily_stats.unionByName(
            _clip_in_passes(price_levels, oversized_days, bounds_udf)
        )
    return daily_stats.select(
        *DAY_KEYS,
        "tick_count",
        "kept_count",
        "rounds",
        (col("mean") / UNITS_PER_PRICE).alias("clean_mean"),
        from_units("low").alias("clean_low"),
        from_units("high").alias("clean_high"),
    )
